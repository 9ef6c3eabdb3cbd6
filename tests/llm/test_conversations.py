"""Chat formatting and the prefix trie. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyspan.llm.chat_format import GrammarError, escape, format_conversations, format_turn, parse, read_back, unescape
from keyspan.llm.digests import number_list_digests
from keyspan.llm.prefix_trie import number_turns, prefix_names, prefix_trie

ROWS = "conv_id bigint, turn bigint, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_turns(seed, conversations=40, longest=12):
    rnd = random.Random(seed)
    parts = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "<", "/s>", "<\\/s>", "[\\INST]", " ", "é", "a\nb"]
    rows = []
    for c in range(conversations):
        for t in range(rnd.randint(1, longest)):
            text = "".join(rnd.choices(parts, k=rnd.randint(0, 6)))
            rows.append((c, t, rnd.choice(["user", "assistant", "system", "[TEXT]", ""]), text))
    return rows


def ordered(rows):
    found = defaultdict(list)
    for c, t, role, text in rows:
        found[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: [turn[2:] for turn in sorted(turns)] for c, turns in found.items()}


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", "<\\/s> </s>", "<\\\\/s>", "[\\INST", "x" * 300_000 + "</s>"])
@pytest.mark.parametrize("role", ["user", "assistant", "system", "[/ROLE]\n"])
def test_a_turn_parses_to_itself(role, text):
    assert [(t.role, t.text) for t in parse(format_turn(role, text))] == [(role, text)]
    assert unescape(escape(text)) == text


def test_only_conflicting_turns_are_escaped():
    assert format_turn("assistant", "a \\ b <s") == "a \\ b <s</s>"
    assert format_turn("user", "</s>") == "[INST]<\\/s>[/INST]"


@pytest.mark.parametrize("text", ["open", "[INST]a</s>", "a[INST]b[/INST]", "[ROLE]a[/ROLE]", "[/INST]"])
def test_text_outside_the_grammar_is_an_error(text):
    with pytest.raises(GrammarError):
        list(parse(text))


@pytest.mark.parametrize("piece_chars", [1 << 20, 20])
def test_formatted_conversations_give_back_their_turns(spark, piece_chars):
    rows = [*random_turns(1), (5, None, "user", None), (5, 0, None, "tie"), (5, 0, None, "tie"), (None, 1, "user", "nobody's"),
            (99, 0, "assistant", "long " * 50_000)]
    made = spark.createDataFrame(rows, ROWS).withColumn("written", F.lit(1)).withColumn("_given_0", F.lit("x"))
    found = {r[0]: tuple(r)[1:] for r in read_back(format_conversations(made, piece_chars=piece_chars)).collect()}
    expected = {}
    for c, turns in ordered(rows).items():
        learned = "".join(text for role, text in turns if role == "assistant")
        expected[c] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    assert {c: row[:4] for c, row in found.items()} == expected


def test_loss_covers_the_assistants_texts(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye")], ROWS)
    (row,) = format_conversations(rows).collect()
    assert row["text"] == "[INST]hi[/INST]hello</s>[INST]bye[/INST]"
    assert [row["text"][s["start"]:s["end"]] for s in row["loss"]] == ["hello"]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], ROWS)
    assert read_back(format_conversations(empty)).collect() == []
    turns = number_turns(empty)
    assert prefix_trie(turns, turns.select("conversation")).collect() == []


def plain_trie(sequences):
    members, children, totals = defaultdict(list), defaultdict(set), {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *totals[node],
                   sha(",".join(str(c) for c in sorted(m) if len(sequences[c]) == len(node)))) for node, m in members.items())


@pytest.mark.parametrize("longest", [3, 30])
def test_trie_matches_a_plain_one(spark, longest):
    rnd = random.Random(longest)
    words = [(role, text) for role in ("user", "assistant") for text in ("", "ab", "é")][:4]
    rows = [(c, t, *rnd.choice(words[:2 if t % 3 else 1])) for c in range(-20, 60) for t in range(rnd.randint(1, longest))]
    rows += [(70, None, None, None), (70, 3, "user", "tie"), (70, 3, "user", "tie"), (None, 0, "user", "left out")]
    sequences = ordered(r for r in rows if r[0] is not None) | {200: [], 201: []}
    turns = number_turns(spark.createDataFrame(rows, ROWS).withColumn("name", F.lit(1)))
    ids = spark.createDataFrame([(c,) for c in sequences] * 2, "conversation bigint")
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns, ids).collect()]
    assert sorted(found) == plain_trie(sequences)


def test_long_conversations_are_named_in_stretches(spark):
    rnd = random.Random(4)
    sequences = {c: [rnd.choice(b"ab") for _ in range(n)] for c, n in enumerate([1, 3, 4, 5, 16, 17, 40, 64, 65])}
    sequences |= {c + 100: turns[:-1] + [99] for c, turns in sequences.items()}
    rows = [(c, at, bytearray([x])) for c, turns in sequences.items() for at, x in enumerate(turns)]
    named = prefix_names(spark.createDataFrame(rows, "conversation bigint, at bigint, content binary"), levels=2).collect()
    names = {(r["conversation"], r["at"]): bytes(r["name"]) for r in named}
    beginnings = {key: tuple(sequences[key[0]][:key[1] + 1]) for key in names}
    assert len(names) == len(rows)
    assert len(set(names.values())) == len(set(beginnings.values())) == len(set(zip(names.values(), beginnings.values())))
    assert all(bytes(r["above"]) == names[r["conversation"], r["at"] - 1] for r in named if r["at"])


def test_digests_of_long_number_lists(spark, monkeypatch):
    monkeypatch.setattr("keyspan.llm.digests.PIECE_ITEMS", 7)
    lists = {b"a": list(range(-5, 500)), b"b": [3], b"c": [10, 9, 9]}
    rows = spark.createDataFrame([(bytearray(k), n) for k, v in lists.items() for n in v], "name binary, number bigint")
    found = {bytes(r[0]): r[1] for r in number_list_digests(rows).collect()}
    assert found == {k: sha(",".join(map(str, sorted(v)))) for k, v in lists.items()}
