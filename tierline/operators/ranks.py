"""Exact percentiles of groups of any size.

Ordering a whole group would put it into one task.  Instead each group's values are
counted in ranges first.  The counts tell which range holds the wanted rank, and only
that range's values are ordered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each doubling of a value.
RANGES = 256


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group, the smallest value that at least so many percent of the group's values do not exceed.

    ``percents`` maps the result's columns to whole percents.  Values are finite
    numbers; null ones don't count, and a group without any has no row.  NULL group
    keys form groups like any other.
    """
    size = F.col(value).cast("double")
    spread = F.signum(size) * F.floor(F.log2(1 + F.abs(size)) * RANGES)
    values = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n")).withColumn("_range", spread)
    ranges = values.groupBy(*by, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*by)
    upto = F.sum("_n").over(group.orderBy("_range"))
    placed = ranges.select(*by, "_range", upto.alias("_upto"), (upto - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("_total"))
    wanted = {c: F.ceil(F.col("_total") * p / 100) for c, p in percents.items()}  # the ranks
    found = [F.when((F.col("_before") < rank) & (rank <= F.col("_upto")), rank) for rank in wanted.values()]
    holding = placed.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_range").alias("_in"), "_before", *[f.alias(f"_rank_{c}") for c, f in zip(wanted, found)])
    holding = holding.where(F.coalesce(*[f"_rank_{c}" for c in wanted]).isNotNull())
    same = F.col("_range") == F.col("_in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    few = values.join(holding, same).withColumn("_reached", F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy(value)))
    return few.groupBy(*by).agg(*[F.min(F.when(F.col("_reached") >= F.col(f"_rank_{c}"), F.col(value))).alias(c) for c in wanted])
