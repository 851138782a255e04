"""Active cabs and drivers over any period, from one small stored summary for each day.

A summary holds a sketch of the day's distinct cabs and one of its drivers.  Sketches of
several days merge into that of the whole period, in which a cab counts once.  So a
period is answered from its days' summaries, whatever the number of rides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.taxi.reports import valid_raw_rides

#: The sketches have 2**PRECISION registers, for a relative standard error of about 1.1%.
PRECISION = 13
_SKETCHES = {"cabs": "CabNumber", "drivers": "DriverLicenseNumber"}


def daily_activity(raw: DataFrame) -> DataFrame:
    """Per pickup day: its valid ``rides`` and sketches of distinct ``cabs`` and ``drivers``."""
    dated = valid_raw_rides(raw).where("PickupTime is not null").withColumn("pickup_date", F.to_date("PickupTime"))
    sketches = [F.hll_sketch_agg(c, PRECISION).alias(name) for name, c in _SKETCHES.items()]
    return dated.groupBy("pickup_date").agg(F.count("*").alias("rides"), *sketches)


def trailing_activity(daily: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """For each summarised day and number of days: the rides, cabs and drivers of the period that ends with it."""
    lengths = F.array(*[F.lit(n) for n in periods])
    # A day belongs to the periods that end on it or on one of the days after it
    ends = daily.withColumn("days", F.explode(lengths)).withColumn("end", F.explode(F.sequence("pickup_date", F.expr("date_add(pickup_date, days - 1)"))))
    merged = ends.groupBy("end", "days").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_est") for name in _SKETCHES], F.sum("rides").alias("rides")
    )
    return merged.join(daily.select(F.col("pickup_date").alias("end")), "end").select(F.col("end").alias("pickup_date"), "days", "cabs_est", "drivers_est", "rides")
