"""Prepare a corpus for training: drop poor documents, near-copies and benchmark leaks, then tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes as Parquet and reads back as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import quality
from tierline.llm.decontamination import find_leaks
from tierline.llm.shared import saved
from tierline.llm.simhash_dedup import near_duplicates
from tierline.llm.vocabulary import tokenizer_spec
from tierline.llm.word_bpe import encode_digests

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Column that tells rows apart, since document ids may be null or repeated.
ROW = "_document_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``ROW``, written once so that every later read sees the same numbers."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Without labels of both kinds there is nothing to judge by, and all stay.
    """
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.accepted(docs, model) if len(model.leaf) else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, words=3, radius=2, key=ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).getField(ROW).alias(ROW))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows that contain a benchmark item.

    An item of fewer than five words drops only rows that consist of it, since
    other texts use such words by chance.
    """
    rows = _numbered(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key=ROW).select(ROW).distinct()
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining documents and decode them again: counts and digests of both."""
    return encode_digests(docs, tokenizer_spec(None, "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage in order to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
