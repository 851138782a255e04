"""Grouped summaries, ranked top-k and distribution sketches.

All are single ``groupBy`` aggregations with a partial (map-side) step, so a
hot group is pre-aggregated inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ride_measures(
    count_col: str = "RideId",
    distance_col: str = "TripDistance",
    amount_col: str = "TotalAmount",
) -> list[Column]:
    """Gold measures: count of non-NULL ride ids, total distance, total amount."""
    return [
        F.count(count_col).alias("TotalRides"),
        F.sum(distance_col).alias("TotalDistance"),
        F.sum(amount_col).alias("TotalAmount"),
    ]


def summarize(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gold summary of rides per ``keys``; NULL key values form their own groups."""
    return df.groupBy(*keys).agg(*ride_measures())


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank_col``.

    Spark plans ``row_number() <= k`` as a per-partition group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(counts: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked 1..k.

    Planned as a ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those reach the final merge.
    """
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # ``top`` holds at most k rows, so this window runs over a bounded input.
    return top.withColumn(rank_col, F.row_number().over(w))


def quantiles(value: str | Column, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles (a mergeable sketch, relative rank error ``1/accuracy``).

    Each returned value is an actual input value.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v, list(probabilities), accuracy)


def approx_distinct(value: str | Column, rsd: float = 0.02) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (relative standard deviation ``rsd``)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.approx_count_distinct(v, rsd)
