"""Date parts and calendar buckets of timestamps.

All functions read timestamps in the session time zone; the pipelines pin the
session to UTC (see :func:`use_utc`) so the parts are UTC parts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Read and write timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def date_parts(ts: str, prefix: str = "Pickup") -> dict[str, Column]:
    """Year, month and day of month of ``ts`` as INT columns named ``<prefix>Year`` etc."""
    c = F.col(ts)
    return {
        f"{prefix}Year": F.year(c).cast("int"),
        f"{prefix}Month": F.month(c).cast("int"),
        f"{prefix}Day": F.dayofmonth(c).cast("int"),
    }


def to_date(ts: str) -> Column:
    return F.to_date(F.col(ts))


def hour_bucket(ts: str) -> Column:
    """``ts`` truncated to the start of its clock hour."""
    return F.date_trunc("hour", F.col(ts))


def minutes_between(start: str, end: str) -> Column:
    """``end - start`` in (fractional) minutes; negative when ``end`` is earlier."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(60_000_000.0)
