"""Reports over raw, silver and gold ride data.

Each function takes DataFrames (raw rides, silver rides, zones) and returns a
lazy plan; nothing is collected.  How the zone list is joined is left to Spark,
which knows its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.dates import date_parts, hour_bucket, minutes_between
from tierline.operators.profile import column_profile
from tierline.operators.quality import drop_violations, rule_metrics, violated_rule_names
from tierline.operators.summaries import (
    approx_distinct,
    quantiles,
    summarize,
    top_k,
    top_k_per_group,
)
from tierline.taxi import schemas as S
from tierline.taxi.zones import valid_zones

ROUTE_KEYS = ["PickupLocationId", "DropLocationId"]
DATE_KEYS = ["PickupYear", "PickupMonth", "PickupDay"]


# -- raw rides ----------------------------------------------------------------
def valid_raw_rides(raw: DataFrame) -> DataFrame:
    """Raw rides meeting both drop rules (repeats kept)."""
    return drop_violations(raw, S.DROP_RULES)


def payment_mix_by_month(raw: DataFrame) -> DataFrame:
    """Rides, amount and tips per payment type per pickup month among valid raw rides."""
    parts = date_parts("PickupTime")
    return (
        valid_raw_rides(raw)
        .select(parts["PickupYear"].alias("PickupYear"), parts["PickupMonth"].alias("PickupMonth"),
                "PaymentType", "TotalAmount", "TipAmount")
        .groupBy("PickupYear", "PickupMonth", "PaymentType")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("TotalAmount").alias("amount"),
            F.sum("TipAmount").alias("tips"),
        )
    )


def _dated_valid(raw: DataFrame) -> DataFrame:
    return valid_raw_rides(raw).where(F.col("PickupTime").isNotNull()).withColumn(
        "pickup_date", F.to_date("PickupTime")
    )


def cab_daily_activity(raw: DataFrame) -> DataFrame:
    """Per cab (as stored) and pickup day: rides, distance, revenue, first and last pickup."""
    return (
        _dated_valid(raw)
        .where(F.col("CabNumber").isNotNull())
        .groupBy("CabNumber", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("TripDistance").alias("distance"),
            F.sum("TotalAmount").alias("amount"),
            F.min("PickupTime").alias("first_pickup"),
            F.max("PickupTime").alias("last_pickup"),
        )
    )


def distinct_cabs_by_day(raw: DataFrame) -> DataFrame:
    """Exact distinct cabs and drivers per pickup day.

    Computed as two de-duplicating aggregations per (day, value) joined on the
    day, rather than one multi-distinct aggregate that would copy each row
    once per distinct column.
    """
    dated = _dated_valid(raw)
    rides = dated.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rides"))
    cabs = (
        dated.where(F.col("CabNumber").isNotNull())
        .select("pickup_date", "CabNumber").distinct()
        .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("cabs"))
    )
    drivers = (
        dated.where(F.col("DriverLicenseNumber").isNotNull())
        .select("pickup_date", "DriverLicenseNumber").distinct()
        .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("drivers"))
    )
    return (
        rides.join(cabs, "pickup_date", "left")
        .join(drivers, "pickup_date", "left")
        .select(
            "pickup_date",
            F.coalesce("cabs", F.lit(0)).cast("bigint").alias("cabs"),
            F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
            "rides",
        )
    )


def approx_distinct_cabs_by_day(raw: DataFrame) -> DataFrame:
    """Estimated distinct cabs and drivers per pickup day (HyperLogLog++, ~2% relative standard error), exact ride count."""
    return (
        _dated_valid(raw)
        .groupBy("pickup_date")
        .agg(
            approx_distinct("CabNumber").alias("cabs_est"),
            approx_distinct("DriverLicenseNumber").alias("drivers_est"),
            F.count(F.lit(1)).alias("rides"),
        )
    )


def rule_metrics_batch(raw: DataFrame) -> DataFrame:
    """Passed and failed rows per ride rule over every raw row."""
    return rule_metrics(raw, S.RIDE_RULES)


def ride_id_guard(raw: DataFrame) -> DataFrame:
    """Verdict of the fail rule over every raw row: violations and pass / fail."""
    rule = S.VALID_RIDE_ID
    return raw.agg(F.count_if(rule.violated).alias("violations")).select(
        F.lit(rule.name).alias("rule"),
        "violations",
        F.when(F.col("violations") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("outcome"),
    )


def dropped_rides(raw: DataFrame) -> DataFrame:
    """Raw rides the drop rules remove, with the names of the rules each broke."""
    failed = violated_rule_names(S.DROP_RULES)
    return (
        raw.select(
            "RideId", "VendorId", "PickupTime", "PickupLocationId", "TripDistance", "TotalAmount",
            failed.alias("failed_rules"),
        )
        .where(F.size("failed_rules") > 0)
    )


def duplicate_rides(raw: DataFrame) -> DataFrame:
    """Ride keys (RideId, VendorId) occurring more than once, with distinct versions and exact repeats.

    First collapses identical rows (all ride columns, NULLs equal) with a
    counting aggregation, then counts versions per key; both steps combine
    map-side, so a hot key never lands whole in one task.
    """
    cols = list(S.RIDE_COLUMNS)
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("RideId", "VendorId")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("rows") > 1)
        .select(
            "RideId", "VendorId",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_versions").cast("bigint").alias("distinct_versions"),
            (F.col("rows") - F.col("distinct_versions")).cast("bigint").alias("exact_repeats"),
        )
    )


def bronze_column_profile(raw: DataFrame) -> DataFrame:
    return column_profile(raw)


# -- batch silver -------------------------------------------------------------
def hourly_pickups_by_zone(silver: DataFrame) -> DataFrame:
    """Pickups and amount per pickup zone per clock hour."""
    return (
        silver.where(F.col("PickupTime").isNotNull())
        .groupBy("PickupLocationId", hour_bucket("PickupTime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("TotalAmount").alias("amount"))
    )


def top_routes_per_day(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-drop routes of every pickup day."""
    counts = (
        silver.where(F.col("PickupTime").isNotNull())
        .groupBy(F.to_date("PickupTime").alias("pickup_date"), "PickupLocationId", "DropLocationId")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    order = [
        F.col("rides").desc(),
        F.col("PickupLocationId").asc_nulls_last(),
        F.col("DropLocationId").asc_nulls_last(),
    ]
    return top_k_per_group(counts, ["pickup_date"], order, k).select(
        "pickup_date", F.col("rank").cast("int").alias("rank"), "PickupLocationId", "DropLocationId", "rides"
    )


def approx_top_routes(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes over all rides with their ride counts.

    Routes are bounded by the zone list squared, so a map-side-combined count
    per route is both exact and cheaper than a frequency sketch; the final
    top-k keeps only ``k`` rows per task.
    """
    counts = silver.groupBy("PickupLocationId", "DropLocationId").agg(F.count(F.lit(1)).alias("rides_est"))
    order = [
        F.col("rides_est").desc(),
        F.col("PickupLocationId").asc_nulls_last(),
        F.col("DropLocationId").asc_nulls_last(),
    ]
    return top_k(counts, order, k).select(
        F.col("rank").cast("int").alias("rank"), "PickupLocationId", "DropLocationId", "rides_est"
    )


def zone_revenue_share_by_hour(silver: DataFrame) -> DataFrame:
    """Each pickup zone's rides, revenue and share of the revenue of its UTC pickup hour.

    Aggregates per (hour, zone) first; the share is a window over the rows of
    one hour, which number at most the zones, however many rides the hour has.
    """
    per_zone = (
        silver.where(F.col("PickupTime").isNotNull())
        .groupBy(hour_bucket("PickupTime").alias("pickup_hour"), "PickupLocationId")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("TotalAmount").alias("revenue"))
    )
    hour_total = F.sum("revenue").over(Window.partitionBy("pickup_hour"))
    return per_zone.withColumn("revenue_share", F.col("revenue") / hour_total)


def trip_duration_quantiles_by_zone(silver: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per pickup zone."""
    q = quantiles(minutes_between("PickupTime", "DropTime"), [0.5, 0.9])
    return (
        silver.where(F.col("PickupTime").isNotNull() & F.col("DropTime").isNotNull())
        .groupBy("PickupLocationId")
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
        .select(
            "PickupLocationId",
            "rides",
            F.col("_q")[0].cast("double").alias("p50_min"),
            F.col("_q")[1].cast("double").alias("p90_min"),
        )
    )


def gold_by_month(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["PickupYear", "PickupMonth"])


def with_pickup_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Every pairing of a ride with a valid zone row on its pickup location."""
    z = valid_zones(zones).select("LocationId", "Zone", "Borough")
    return silver.join(z, silver["PickupLocationId"] == z["LocationId"], "inner")


def gold_by_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides, distance and amount per pickup zone name and borough (names as stored)."""
    return summarize(with_pickup_zone(silver, zones), ["Zone", "Borough"])


def gold_by_zone_and_date(silver: DataFrame, zones: DataFrame) -> DataFrame:
    return summarize(with_pickup_zone(silver, zones), ["Zone", "Borough", *DATE_KEYS])


def borough_flow(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Ride flows between pickup and drop boroughs, both ends resolved against valid zones."""
    z = valid_zones(zones).select("LocationId", "Borough")
    pick = z.select(F.col("LocationId").alias("_pl"), F.col("Borough").alias("PickupBorough"))
    drop = z.select(F.col("LocationId").alias("_dl"), F.col("Borough").alias("DropBorough"))
    pairs = silver.join(pick, F.col("PickupLocationId") == F.col("_pl")).join(
        drop, F.col("DropLocationId") == F.col("_dl")
    )
    return summarize(pairs, ["PickupBorough", "DropBorough"])


def daily_zone_revenue(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides and revenue per pickup borough per day."""
    return (
        with_pickup_zone(silver, zones)
        .groupBy("Borough", *DATE_KEYS)
        .agg(F.count("RideId").alias("TotalRides"), F.sum("TotalAmount").alias("TotalAmount"))
        .withColumn("AvgAmount", F.col("TotalAmount") / F.col("TotalRides"))
    )


def fare_per_mile_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Average amount per mile and per ride by pickup borough."""
    return (
        with_pickup_zone(silver, zones)
        .groupBy("Borough")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("TotalAmount").alias("_amount"),
            F.sum("TripDistance").alias("_distance"),
        )
        .select(
            "Borough",
            "rides",
            (F.col("_amount") / F.col("_distance")).alias("amount_per_mile"),
            (F.col("_amount") / F.col("rides")).alias("amount_per_ride"),
        )
    )


def zone_unmatched_rides(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides whose pickup location has no valid zone, summarised per pickup location."""
    z = valid_zones(zones).select("LocationId").distinct()
    unmatched = silver.join(z, silver["PickupLocationId"] == z["LocationId"], "left_anti")
    return summarize(unmatched, ["PickupLocationId"])


def amount_quantiles_by_day(silver: DataFrame) -> DataFrame:
    """Approximate quartiles of the charged amount per pickup day."""
    return (
        silver.groupBy(*DATE_KEYS)
        .agg(F.count(F.lit(1)).alias("rides"), quantiles("TotalAmount", [0.25, 0.5, 0.75]).alias("_q"))
        .select(
            *DATE_KEYS,
            "rides",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def vendor_daily_summary(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["VendorId", *DATE_KEYS])


# -- stand-in ride feed -------------------------------------------------------
def rides_from_lineitem(lineitem: DataFrame) -> DataFrame:
    """One ride per order line: the shared order-line table as a stand-in ride feed."""
    amount = (
        F.when(F.col("l_partkey") % 50 == 0, F.lit(None).cast("double"))
        .when(F.col("l_partkey") % 50 == 1, -F.col("l_extendedprice"))
        .otherwise(F.col("l_extendedprice"))
    )
    return lineitem.select(
        (F.col("l_orderkey") + 1).cast("bigint").alias("RideId"),
        F.col("l_linenumber").cast("int").alias("VendorId"),
        F.col("l_shipdate").cast("timestamp").alias("PickupTime"),
        (F.col("l_partkey") % 26).cast("int").alias("PickupLocationId"),
        (F.col("l_suppkey") % 25).cast("int").alias("DropLocationId"),
        F.round(F.col("l_discount") * 100).cast("double").alias("TripDistance"),
        amount.cast("double").alias("TotalAmount"),
    )


def daily_summary_from_lineitem(lineitem: DataFrame) -> DataFrame:
    rides = valid_raw_rides(rides_from_lineitem(lineitem))
    parts = date_parts("PickupTime")
    return summarize(rides.withColumns(parts), DATE_KEYS)
