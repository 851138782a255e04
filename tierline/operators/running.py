"""Running (prefix) aggregates over an ordered table, computed in parallel.

A window with no partition would pull every row into one task.  Instead rows
are bucketed (by default by the calendar day of the order column): a window
partitioned by bucket gives the running value inside each bucket, and a
second window over the per-bucket totals (one row per bucket, so small) gives
the value of all earlier buckets.  Ties in the order column are treated alike:
``inclusive=False`` counts only strictly smaller order values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def running(
    df: DataFrame,
    order: str,
    value: str,
    how: str = "sum",
    inclusive: bool = True,
    out: str = "running",
    bucket: Column | None = None,
) -> DataFrame:
    """``df`` plus column ``out``: ``how`` (sum / max) of ``value`` over rows ordered no later than this one.

    ``order`` must be a timestamp column.  With ``inclusive=False`` only rows
    with a strictly smaller ``order`` count; the result is NULL when none do.
    """
    agg = _AGGS[how]
    key = F.unix_micros(F.col(order))
    d = df.withColumns({"_bucket": bucket if bucket is not None else F.to_date(order), "_key": key})
    upper = 0 if inclusive else -1
    inside = Window.partitionBy("_bucket").orderBy("_key").rangeBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_inside", agg(F.col(value)).over(inside))
    totals = d.groupBy("_bucket").agg(agg(F.col(value)).alias("_total"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket (per day by default): a small table, ranked in one task.
    before = totals.withColumn("_before", agg(F.col("_total")).over(earlier)).select("_bucket", "_before")
    joined = d.join(before, "_bucket", "left")
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
        if not inclusive:
            combined = F.when(F.col("_before").isNull() & F.col("_inside").isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(F.col("_before"), F.col("_inside"))
    return joined.withColumn(out, combined).drop("_bucket", "_key", "_inside", "_before")
