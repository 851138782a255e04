"""Inferring column types of delivered CSV files, as one distributed aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.parsing import INFERENCE_ORDER, parse_exact
from tierline.sources.files import csv_header, read_csv_text


def infer_types(text: DataFrame) -> DataFrame:
    """The narrowest type every non-empty value of each text column parses as exactly.

    Candidates are INT, BIGINT, DOUBLE and TIMESTAMP, then STRING.  Values are
    taken as delivered (no trimming), so a column holding ``NA`` or numbers
    padded with spaces is STRING; an all-empty column is STRING.  All columns
    and candidate types are checked in a single pass over the data; the result
    has one row per column: ``position`` (from 1), ``column_name``,
    ``inferred_type``.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        value = F.col(f"`{c}`")
        present = value.isNotNull() & (value != "")
        aggs.append(F.count_if(present).alias(f"_{i}_present"))
        for t in INFERENCE_ORDER:
            aggs.append(F.count_if(present & parse_exact(value, t).isNull()).alias(f"_{i}_{t}"))
    misses = text.agg(*aggs)
    rows = []
    for i, c in enumerate(text.columns):
        choice = F.lit("STRING")
        for t in reversed(INFERENCE_ORDER):
            choice = F.when(F.col(f"_{i}_{t}") == 0, F.lit(t)).otherwise(choice)
        choice = F.when(F.col(f"_{i}_present") == 0, F.lit("STRING")).otherwise(choice)
        rows.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                choice.alias("inferred_type"),
            )
        )
    return misses.select(F.inline(F.array(*rows)))


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infer the column names (from the header) and types of the CSV files under ``path``."""
    names = csv_header(spark, path)
    return infer_types(read_csv_text(spark, path, names))
