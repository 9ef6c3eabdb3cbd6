"""Token alignment against a plain version, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyspan.llm import alignment
from keyspan.llm.alignment import Aligner, align, align_and_score, pack, unpack

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(aligner, text):
    """The whole text through both tokenizers at once."""
    whole = (" " + text).encode() if text else b""
    sides = [[(i, aligner.first_bytes[i]) for i in aligner.first.encode(" " + text, add_special_tokens=False).ids],
             [(i, aligner.second_bytes[i]) for i in aligner.second.encode(text)]] if text else [[], []]
    if any(b"".join(t for _, t in side) != whole for side in sides):
        return []
    groups, at, ends = [], [0, 0], [0, 0]
    group = ([], [])
    while ends[0] < len(whole) or ends[1] < len(whole):
        k = int(ends[1] < ends[0])
        token, size = sides[k][at[k]]
        group[k].append(token)
        at[k] += 1
        ends[k] += len(size)
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def texts(seed, size=60):
    rnd = random.Random(seed)
    words = ["the", "naïve", "日本語", "😀😀", "<|endoftext|>", "</s>", "  ", "\n", "\t", "\u00a0", "\u2003", "\u200b", "é",
             "3.14", "''s", "\r\n", "don't", "a\x00", "\ufeff", "antidisestablishmentarianism"]
    made = [rnd.choice(["", " ", "\n"]).join(rnd.choices(words, k=rnd.randint(1, 12))) for _ in range(size)]
    made += [" ".join(rnd.choices(words, k=40)) for _ in range(size)]
    return [*made, None, "", " ", "the", "the", "a ▁ b", "the the  the " * 3000]


@pytest.mark.parametrize("entries, remembered", [(1 << 21, 1000), (50, 5)])
def test_scores_match_a_plain_count(spark, monkeypatch, entries, remembered):
    monkeypatch.setattr(alignment, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    aligner = Aligner(*FILES)
    rows = [*enumerate(texts(2)), (3, "the repeated key"), (None, "the")]
    docs = [(key, plain_groups(aligner, text)) for key, text in rows]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for _, groups in docs]
    held = Counter(pair for pairs in links for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = Counter(
        (key, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(pairs.values()),
         hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
         sum(n for p, n in pairs.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in pairs.items()))
        for (key, groups), pairs in zip(docs, links, strict=True))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).withColumn("block", F.lit("x"))
    assert Counter(tuple(r) for r in align_and_score(frame, *FILES).collect()) == expected
    found = {(r["doc_id"], r["groups"]) for r in align(frame, *FILES).collect()}
    assert found == {(key, written(groups)) for key, groups in docs}


def test_no_documents(spark):
    assert align_and_score(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).collect() == []


def test_bitmaps_of_few_and_many_documents():
    for slots in ([0], [5, 70], range(0, 200, 2), []):
        width = alignment.bitmap_bytes(200)
        assert unpack(pack(list(slots), width), width).tolist() == list(slots)
