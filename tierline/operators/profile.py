"""Column profiles: nulls, distinct values, minimum and maximum per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.rendering import value_text


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``.

    ``rows`` and ``null_count`` come from one aggregation over every column;
    ``distinct_count`` is exact and computed per column from that column
    alone (Parquet reads only that column), each a two-step distinct with
    map-side de-duplication, so no multi-distinct expansion multiplies the
    data.  ``min_value`` / ``max_value`` use the column's own type order and
    are rendered as text (integers as digits, doubles in shortest round-trip
    form, timestamps as ``YYYY-MM-DD HH:MM:SS.ffffff``).
    """
    fields = df.schema.fields
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        *[F.min(F.col(f"`{f.name}`")).alias(f"lo{i}") for i, f in enumerate(fields)],
        *[F.max(F.col(f"`{f.name}`")).alias(f"hi{i}") for i, f in enumerate(fields)],
    )
    summary = base.select(
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("idx"),
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n{i}").alias("null_count"),
                        value_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                        value_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
    distincts = reduce(
        DataFrame.unionByName,
        [
            df.select(F.col(f"`{f.name}`").alias("v"))
            .where(F.col("v").isNotNull())
            .distinct()
            .agg(F.count(F.lit(1)).alias("distinct_count"))
            .select(F.lit(i).alias("idx"), "distinct_count")
            for i, f in enumerate(fields)
        ],
    )
    return (
        summary.join(distincts, "idx")
        .orderBy("idx")
        .select(
            "column_name",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("null_count").cast("bigint").alias("null_count"),
            F.col("distinct_count").cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )
