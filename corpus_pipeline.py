"""Turn a table of documents into packed training sequences.

``STAGES`` are applied in order. Each takes what the one before kept and is
written before the next one reads it, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.llm.decontaminate import find_passages
from keyspan.llm.line_spread import remove_widespread_lines
from keyspan.llm.near_duplicates import keep_one_of_each
from keyspan.llm.packing import default_tokenizer, pack_documents
from keyspan.llm.storage import fresh_folder
from keyspan.llm.toxicity import score_toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic, by a model of the labelled ones among them."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on ten or more sources; ``n_chars`` follows the text."""
    trimmed = remove_widespread_lines(docs, min_sites=10)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return trimmed.select(*[length if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by at most three bits."""
    return keep_one_of_each(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with the benchmark."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)
    return found.filter(F.size("hits") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer(), size=2048, end=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``; stages are written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
