"""Jobs that apply the operators to the tables of a folder, each over all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.llm.alignment import align_and_score
from keyspan.llm.credentials import find_credentials
from keyspan.llm.decontaminate import find_passages
from keyspan.llm.line_spread import remove_widespread_lines
from keyspan.llm.near_duplicates import near_duplicates
from keyspan.llm.packing import default_tokenizer, pack_documents
from keyspan.llm.repeats import remove_repeats
from keyspan.llm.toxicity import score_toxicity, train
from keyspan.llm.url_rules import judge_urls
from keyspan.llm.vector_search import integer_vectors, top_inner_products

#: URL patterns and verdicts; a pattern holds for the host's subdomains too.
URL_POLICY = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
              ("com/de/", "block"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and a digest of the items found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash of three-word shingles and the least document within three bits, over any steps."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that 13-word repeats of earlier documents cover, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, width=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten or more sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_widespread_lines(docs, min_sites=10).select("doc_id", "n_lines", "n_removed", "text")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with its host, path, the policy's pattern for it and the verdict."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_POLICY).select("page_id", "host", "path", "rule", "verdict")


def _held_out(key: str) -> Column:
    """A fifth of the keys, which no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model of the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, _table(spark, folder, "labels").filter(~_held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials found in it: counts by pattern, a digest of these, all, and the linked ones."""
    found = find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    proven = F.filter("credentials", lambda c: c["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("credentials", lambda c: c["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(proven).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("credentials")).alias("spans"),
                        F.array_join(F.transform(F.filter("credentials", lambda c: c["link"].isNotNull()), lambda c: F.concat_ws(
                            ":", c["link"], c["start"], c["end"])), ",").alias("links"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest integer inner product."""
    vectors = integer_vectors(_table(spark, folder, "embeddings"), F.col("vec_id"), F.col("embedding"), scale=64)
    return top_inner_products(vectors, vectors.filter(F.col("id") % 20 == 0), k=20).select(
        F.col("query_id"), "rank", "vec_id", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, default_tokenizer(), size=2048, end=0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two public tokenizers meet and how common its linked ids are in the corpus."""
    files = os.environ["TOKENIZER_DIR"]
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return align_and_score(docs, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
