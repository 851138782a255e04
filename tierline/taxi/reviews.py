"""Reports that point out rides to review: odd fares, clashing cabs, and rides that settle late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.ranks import exact_percentiles
from tierline.taxi.reports import DATE_KEYS, valid_raw_rides


def fare_outliers_by_zone(silver: DataFrame) -> DataFrame:
    """Rides whose amount per mile lies outside the 1st to 99th percentile of their pickup zone and month.

    The bounds are exact: the smallest value that 1% (99%) of the group's rides do
    not exceed.  A ride equal to a bound is inside the band.
    """
    group = ["PickupLocationId", "PickupYear", "PickupMonth"]
    rides = silver.withColumn("amount_per_mile", F.col("TotalAmount") / F.col("TripDistance"))
    bounds = exact_percentiles(rides, group, "amount_per_mile", {"p01": 1, "p99": 99})
    bounds = bounds.select(*[F.col(c).alias(f"_{c}") for c in group], "p01", "p99")
    same: Column = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group))
    return rides.join(bounds, same).where("amount_per_mile < p01 or amount_per_mile > p99").select(
        "RideId", "VendorId", "PickupTime", *group, "TripDistance", "TotalAmount", "amount_per_mile", "p01", "p99"
    )


def silver_freshness(silver: DataFrame) -> DataFrame:
    """Per pickup day: its rides, when the latest of them landed, and how many landed after the day ended.

    ``silver`` carries each row's landing time, ``LandedAt``.
    """
    day_end = (F.make_date(*DATE_KEYS) + 1).cast("timestamp")
    late = F.count_if(F.col("LandedAt") >= day_end)
    return silver.groupBy(*DATE_KEYS).agg(
        F.count("*").alias("rides"),
        F.max("LandedAt").alias("latest_landed_at"),
        F.when(F.max(F.col("PickupDay")).isNotNull(), late).alias("late_rides"),
    )


def double_booked_cabs(raw: DataFrame) -> DataFrame:
    """Valid rides whose cab was on another ride at the same time, with the number of such rides.

    A ride clashes with those that start before it ends, less those that end
    before it starts.  Both are running counts over a cab's starts and ends, so no
    pair of rides is ever formed.  Entries of the ride's own id are taken off in
    the same way.
    """
    cab = F.upper(F.regexp_replace("CabNumber", r"^\s+|\s+$", ""))
    ride = ["cab", "RideId", "PickupTime", "DropTime"]
    rides = (
        valid_raw_rides(raw)
        .where("RideId is not null and CabNumber is not null and DropTime > PickupTime")
        .select(cab.alias("cab"), F.col("RideId").cast("bigint").alias("RideId"), "PickupTime", "DropTime")
        .where("cab <> ''")
        .distinct()
    )
    # At equal times, ends come before starts: touching rides don't clash
    moments = rides.select("*", F.inline(F.array(
        F.struct(F.col("PickupTime").alias("at"), F.lit(1).alias("is_start")), F.struct(F.col("DropTime").alias("at"), F.lit(0).alias("is_start"))
    )))

    # A cab's moments are counted day by day, since a placeholder may stand for very many cabs
    moments = moments.withColumn("day", F.to_date("at"))
    counts = [F.sum("is_start").alias("starts"), F.sum(1 - F.col("is_start")).alias("ends")]
    earlier = Window.partitionBy("cab").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("cab", "day").agg(*counts)
    before = days.select("cab", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("starts", "ends")])

    def overlaps(*keys: str) -> Column:
        """At an end: starts so far; at a start: minus the ends so far."""
        past = Window.partitionBy(*keys).orderBy("at", "is_start")
        return F.when(F.col("is_start") == 0, F.sum("is_start").over(past)).otherwise(-F.sum(1 - F.col("is_start")).over(past))

    earlier_days = F.when(F.col("is_start") == 0, F.col("starts")).otherwise(-F.col("ends"))
    counted = moments.join(before, ["cab", "day"]).withColumn("n", earlier_days + overlaps("cab", "day") - overlaps("cab", "RideId"))
    return counted.groupBy(*ride).agg(F.sum("n").alias("clashes")).where("clashes > 0")
