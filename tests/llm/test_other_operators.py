"""Packing, vector search, URL rules, toxicity, archive records and the pipeline, on small rows made up for the tests."""

import gzip
import math
import os
import random
import time
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyspan.llm.packing import BestFit, cut, default_tokenizer, pack_documents
from keyspan.llm.tokens import TokenCache
from keyspan.llm.toxicity import document_counts, label_sample, make_vocabulary, numbered, score_toxicity, train
from keyspan.llm.url_rules import Rule, judge_urls, prune
from keyspan.llm.vector_search import integer_vectors, top_inner_products
from keyspan.llm.warc import derivatives, derive, sha1_digest, write_warc


def test_packing_round_trip(spark):
    rnd = random.Random(1)
    texts = ["".join(rnd.choices(["word ", "Été, ", "  ", "\n", " \n", "it's ", "12.5 ", "a b ", "x.\ny ", "<|endoftext|>"],
                                 k=rnd.randint(0, 60))) for _ in range(80)] + [None, "", "one", "one", "ab " * 400]
    frame = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)],
                                  "doc_id int, text string, source string, length int")
    found = pack_documents(frame, default_tokenizer(), size=64)
    assert found.columns == ["doc_id", "source", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    tokenizer, places, expected = Tokenizer.from_file(default_tokenizer()), defaultdict(list), []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(i, k, a, n, zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()))
                     for k, (a, n) in enumerate(cut(len(ids), 64))]
    rows = found.collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for sequence in map(sorted, places.values()):
        ends = [0, *(a + n for a, n in sequence)]
        assert [a for a, _ in sequence] == ends[:-1] and ends[-1] <= 64
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_cut_and_best_fit():
    assert cut(5, 4) == [(0, 1), (1, 4)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(3, 4) == [(0, 3)]
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 5, 8, 5)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (2, 5)]
    bins = BestFit(10, open_bins=1)
    assert [bins.place(n)[0] for n in (9, 5, 1)] == [0, 1, 1]  # the first is full enough to have closed


def test_search_matches_all_pairs(spark):
    rnd = random.Random(2)
    rows = [(i, [rnd.choice([0.0, 0.25, -0.5, rnd.random()]) for _ in range(6)]) for i in range(70)]
    rows += [(70, [1.0, None]), (71, None), (72, [math.nan]), (73, [math.inf, 1.0]), (None, [1.0]), rows[4], (80, [0.5])]
    frame = spark.createDataFrame(rows, "vec_id int, v array<double>")
    vectors = integer_vectors(frame, F.col("vec_id"), F.col("v"), 64)
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and not 70 <= i < 80}
    expected = []
    for q in (i for i in good if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v, strict=False)), i) for i, v in good.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    found = top_inner_products(vectors, vectors.filter("id % 5 = 0"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_inner_products(vectors.filter("false"), vectors, 3).collect() == []
    assert top_inner_products(vectors.filter("id = 5"), vectors.filter("id = 5"), 3).collect() == []


def test_urls_by_policy_and_mined_rules(spark):
    policy = [("org/", "allow"), ("bad.org/x/", "block"), ("com/", "block")]
    urls = [f"https://a{i}.good.org/en/{i}" for i in range(30)] + [f"http://b{i}.shop.com/pills/{i}" for i in range(30)]
    urls += ["HTTP://Sub.BAD.org/x/1?q#f", "https://bad.org", "ftp://new.net/pills/7", "ftp://new.net/en/", None, "no url", ""]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, policy, min_support=0.1).collect()}
    assert found["HTTP://Sub.BAD.org/x/1?q#f"] == ("sub.bad.org", "/x/1", "bad.org/x/", "block")
    assert found["https://bad.org"][:3] == ("bad.org", "", None)
    assert found["ftp://new.net/pills/7"][2:] == (None, "block") and found["ftp://new.net/en/"][2:] == (None, "allow")
    assert found[None] == found["no url"] == ("", "", None, "allow")
    assert judge_urls(frame.limit(0), policy).collect() == []


def test_pruning_drops_longer_rules_that_are_no_surer():
    short, long = Rule(frozenset("a"), "block", 0.9, 0.5), Rule(frozenset("ab"), "block", 0.9, 0.2)
    surer = Rule(frozenset("ac"), "block", 0.95, 0.1)
    assert prune([long, surer, short]) == [surer, short]


def test_toxicity_on_held_out_texts(spark):
    # The insults are invented words, scattered over random texts.
    rnd = random.Random(3)
    words, insults = [f"w{i}" for i in range(150)], ["blorg", "snarf", "gribbit"]

    def text(toxic):
        made = rnd.choices(words, k=rnd.randint(10, 90))
        for _ in range(4 if toxic else 0):
            made.insert(rnd.randrange(len(made)), rnd.choice(insults))
        return " ".join(made)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(1000, None, 0), (1001, "", 0), (None, "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(frame.select("doc_id", "text"), frame.filter("doc_id % 5 != 0").select("doc_id", "toxic"))
    held = score_toxicity(frame, model).filter("doc_id % 5 = 0 AND doc_id < 1000").collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in held) >= 0.95 * len(held)
    blank = score_toxicity(frame, model).filter("doc_id >= 1000").collect()
    assert all(0 <= r.toxicity < 0.5 for r in blank)
    none = train(frame, frame.filter("false"))
    assert {r.toxicity for r in score_toxicity(frame, none).collect()} == {0.0}


def test_toxicity_training_leaves_the_starting_process_small(spark):
    # 300 made-up texts of 4,000 words each, about 7 MB; "blorg" is an invented insult.
    word = F.concat(F.lit("w"), F.pmod(F.xxhash64("id", "at"), F.lit(2000)))
    frame = (spark.range(300).withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(4000))))
             .groupBy("id").agg(F.array_join(F.collect_list(word), " ").alias("text"))
             .select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"),
                     F.when(F.col("id") % 2 == 1, F.concat("text", F.lit(" blorg blorg"))).otherwise(F.col("text")).alias("text")))
    tracemalloc.start()
    try:
        model = train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 20_000_000  # the packed model and the vocabulary, but not the words of all texts
    assert model.score(b"w1 blorg blorg w2") > model.score(b"w1 w3 w4 w2")


def test_document_counts_cover_every_word(spark):
    frame = spark.createDataFrame([("a b b c",), ("a d",), (None,), ("e f a",)], "text string")
    assert document_counts(frame, {b"a": 0, b"b": 1}, "text").tolist() == [3, 1, 4]


def test_label_sample_sorts_no_whole_label(spark):
    labelled = spark.range(9000).select(F.col("id").alias("key"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    found = label_sample(labelled, 2000)
    assert dict(found.groupBy("toxic").count().collect()) == {0: 2000, 1: 2000}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 2 and "Window" not in plan


def test_rare_words_of_training_texts_sway_the_score(spark):
    # "blorg" is an invented insult, which stands in two of the made-up texts.
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices([f"w{j}" for j in range(40)], k=20) + ["snarf snarf"] * (i % 2)), i % 2)
            for i in range(200)]
    rows += [(1001, "w1 blorg w2 snarf", 1), (1003, "w3 blorg w4 snarf", 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert model.score(b"w5 blorg w6") > model.score(b"w5 unseen w6")


def test_archive_records_refer_to_their_response(spark, scratch):
    page = "<title>A &amp; B</title><p>One<br>two</p><script>no()</script>"
    block = f"HTTP/1.1 200 OK\r\nServer: test\r\nContent-Type: text/html\r\n\r\n{page}".encode()
    head = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://a.example/",
            "WARC-Payload-Digest": "sha1:GIVEN"}
    rows = [(head, block), ({"WARC-Type": "request"}, b"GET"), (None, b""), ({"WARC-Type": "response"}, None)]
    records = derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    found = {r.headers["WARC-Type"]: r for r in records.collect() if r.headers["WARC-Refers-To"] == "<urn:x:1>"}
    text, about = found["conversion"], found["metadata"]
    assert records.count() == 4 and bytes(text.block).decode() == "A & B\nOne\ntwo"
    assert text.headers["WARC-Concurrent-To"] == about.headers["WARC-Record-ID"]
    assert text.headers["WARC-Block-Digest"] == sha1_digest(bytes(text.block))
    assert {"source-payload-digest: sha1:GIVEN", "http-header-server: test", "title: A & B"} <= set(
        bytes(about.block).decode().split("\r\n"))
    write_warc(records, f"{scratch}/warc")
    written = "".join(r.value for r in spark.read.text(f"{scratch}/warc", wholetext=True).collect())
    assert written.count("WARC/1.1\r\nWARC-Type: ") == 4 and written.endswith("\r\n\r\n")


def response(body, *fields):
    return "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body


def conversion(block):
    return next((b.decode() for h, b in derive({}, block) if h["WARC-Type"] == "conversion"), None)


def test_encoded_bodies_are_decoded():
    page = "<p>Grüße</p>".encode() * 2000
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (page[:9], page[9:])) + b"0\r\n\r\n"
    text = "\n".join(["Grüße"] * 2000)
    packed = gzip.compress(page)
    assert conversion(response(chunked, "Transfer-Encoding: chunked")) == text
    assert conversion(response(page, "Transfer-Encoding: chunked")) == text
    assert conversion(response(packed, "Content-Encoding: gzip", "Content-Type: text/html")) == text
    assert conversion(response(packed + packed, "content-encoding: GZIP")) == f"{text}\n{text}"
    assert conversion(response(page, "Content-Encoding: gzip")) == text
    assert conversion(response(zlib.compress(page), "Content-Encoding: deflate")) == text
    assert conversion(response(zlib.compress(page)[2:-4], "Content-Encoding: deflate")) == text
    assert conversion(response(page, "Content-Encoding: br")) is None


def test_only_text_is_converted():
    assert conversion(response(b"\x89PNG\r\n", "Content-Type: image/png")) is None
    assert conversion(response(b"\0\1")) is None
    assert conversion(response(b"a <b> c", "Content-Type: text/plain")) == "a <b> c"
    ((about, _),) = derive({}, response(b"", "Content-Type: image/png"))
    assert about["WARC-Type"] == "metadata" and "WARC-Concurrent-To" not in about


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<title", "<title>", "<", "<p ", "</script ", "<?"])
def test_time_follows_the_length_of_a_page_of_unclosed_markup(piece):
    began = time.process_time()
    derive({}, response(piece.encode() * 500_000))
    assert time.process_time() - began < 10


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns and 0.7 * docs.count() < left.count() <= docs.count()
        assert stage(spark, docs.limit(0), path).collect() == []
    assert corpus_pipeline.run(spark, path).select("doc_id").distinct().count() > 0.6 * docs.count()


def test_inflected_forms_count_by_their_beginning():
    vocabulary, alike = make_vocabulary({b"schlecht", b"schlechter", b"gut"})
    known, unknown, new = numbered([b"schlecht", b"schlechtestes", b"other"], vocabulary)
    assert alike[known] == alike[unknown] and known != unknown
    assert new == len(vocabulary) == len(alike) - 1 and alike[new] not in alike[:-1]


def test_new_words_are_tokenized_as_one_text():
    cache, given = TokenCache(default_tokenizer()), []
    tokenizer = cache.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    cache.tokenizer = Watched()
    text = "Start " + " ".join(f"qz{i}x%\nvé{i}" for i in range(500)) + " <|endoftext|> it's a\tb"
    ids = np.frombuffer(cache.encode(text), np.uint32).tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 10


def test_words_of_letters_are_merged_once_without_splitting(monkeypatch):
    cache, given = TokenCache(default_tokenizer()), []
    tokenizer, merger = cache.tokenizer, cache.merger

    class Watched:
        def __init__(self, inner):
            self.inner = inner

        def encode_batch_fast(self, texts, **options):
            given.extend((self.inner is merger, t) for t in texts)
            return self.inner.encode_batch_fast(texts, **options)

    cache.tokenizer, cache.merger = Watched(tokenizer), Watched(merger)
    texts = ["Start zqblorgé, zqsnarf. zqblorgé", "", "zqsnarf zqblorgé, 12.5 it's zqsnarf", "two  spaces zqx"]
    expected = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in cache.encode_all(texts)] == expected
    assert sum(t.count("zqblorg") for _, t in given) == 1 and all(merged for merged, t in given if "zqblorg" in t)
    # With room for nothing, words are forgotten between groups of texts.
    monkeypatch.setattr("keyspan.llm.tokens.REMEMBERED", 0)
    monkeypatch.setattr("keyspan.llm.tokens.TOGETHER", 20)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in cache.encode_all(texts * 2)] == expected * 2
    assert [*cache.encode_all([])] == []
