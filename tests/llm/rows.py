"""Small document tables for the tests, odd rows included.  All texts are made up for the tests."""

from pyspark.sql import SparkSession

ODD = [None, "", " ", "\n", "word", "two words", "it's  odd\t\n spacing ", "Ünï çödé «naïve» 漢字 🙂", "a\x1cb\x85c\xa0d e", "!!!\x1c x ", "<|endoftext|> and <|startoftext|>x"]


def documents(spark: SparkSession, texts: list):
    """A table with the texts, numbered from 0, and columns whose names clash with the operators' own."""
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, shard int, component_id string")
