"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and ``data_dir``, a folder holding the source
tables as ``<name>.parquet`` (``taxi_trips``, ``taxi_zones``, ``lineitem``,
``events``), and returns a DataFrame.  Jobs that publish tables write them
under :func:`lake_for` (the session's shared checkpoint folder) and register
them in a catalog database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.dates import use_utc
from tierline.operators.changes import latest_per_key
from tierline.plans.storage import default_root, slug
from tierline.plans.tables import Lake, partition_counts
from tierline.sources.files import read_files
from tierline.taxi import activity
from tierline.taxi import deliveries as D
from tierline.taxi import history, layout
from tierline.taxi import reports as R
from tierline.taxi import reviews
from tierline.taxi import schemas as S
from tierline.taxi.batch import bronze_rides, run_batch, validated_silver
from tierline.taxi import zones as Z

EVENT_KEYS = ("user_id", "event_type")
EVENT_SEQUENCE = ("ts",)


def source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_files(spark, source(data_dir, name))


def database_for(data_dir: str, tag: str = "") -> str:
    """Catalog database publishing the tables built from ``data_dir``."""
    return "taxis_" + slug(f"{data_dir}{tag}").rsplit("_", 1)[-1]


def lake_for(spark: SparkSession, data_dir: str, purpose: str = "batch", tag: str = "") -> Lake:
    """The lake where jobs over ``data_dir`` publish their tables.

    Batch and incremental jobs keep separate storage roots but publish into
    one database; a ``tag`` gives a separate database for side experiments.
    """
    return Lake(spark, default_root(spark, purpose + tag, data_dir), database_for(data_dir, tag))


# -- batch pipeline -----------------------------------------------------------
def batch_rides_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full recompute of bronze, silver and gold from the raw rides; returns silver."""
    run = run_batch(spark, source(data_dir, "taxi_trips"), lake_for(spark, data_dir))
    return run.silver()


def rides_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw ride file into the bronze table (partitioned by vendor); returns it."""
    use_utc(spark)
    lake = lake_for(spark, data_dir)
    lake.overwrite(S.RIDES_BRONZE, bronze_rides(read_files(spark, source(data_dir, "taxi_trips"))))
    return lake.read(S.RIDES_BRONZE)


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = run_batch(spark, source(data_dir, "taxi_trips"), lake_for(spark, data_dir)).lake
    return lake.read(S.GOLD_BY_LOCATION)


def gold_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = run_batch(spark, source(data_dir, "taxi_trips"), lake_for(spark, data_dir)).lake
    return lake.read(S.GOLD_BY_DATE)


def partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored partition of the batch bronze (by vendor) and silver (by pickup zone) tables."""
    run = run_batch(spark, source(data_dir, "taxi_trips"), lake_for(spark, data_dir))
    bronze = partition_counts(run.bronze(), "VendorId").select(F.lit("bronze").alias("table_name"), "*")
    silver = partition_counts(run.silver(), "PickupLocationId").select(F.lit("silver").alias("table_name"), "*")
    return bronze.unionByName(silver)


def rides_layout_by_zone_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver rides by zone and time; per zone and day, how much of that table a lookup reads."""
    stored = layout.store_by_zone_and_time(lake_for(spark, data_dir, "layout"), _silver(spark, data_dir))
    return layout.blocks_read(stored, layout.RIDES_BY_ZONE_AND_TIME.block_rows)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_silver(read_source(spark, data_dir, "taxi_trips"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "taxi_trips")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "taxi_zones")


# -- reports over batch silver ------------------------------------------------
def hourly_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_pickups_by_zone(_silver(spark, data_dir))


def top_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_routes_per_day(_silver(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_top_routes(_silver(spark, data_dir))


def zone_revenue_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's share of its hour's revenue over the batch silver rides."""
    return R.zone_revenue_share_by_hour(_silver(spark, data_dir))


def trip_duration_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_duration_quantiles_by_zone(_silver(spark, data_dir))


def gold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gold_by_month(_silver(spark, data_dir))


def gold_by_zone_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gold_by_zone(_silver(spark, data_dir), _zones(spark, data_dir))


# -- reports over raw rides ---------------------------------------------------
def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mix_by_month(_raw(spark, data_dir))


def cab_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cab_daily_activity(_raw(spark, data_dir))


def double_booked_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.double_booked_cabs(_raw(spark, data_dir))


def distinct_cabs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_cabs_by_day(_raw(spark, data_dir))


def approx_distinct_cabs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_cabs_by_day(_raw(spark, data_dir))


def rule_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_metrics_batch(_raw(spark, data_dir))


def ride_id_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ride_id_guard(_raw(spark, data_dir))


def dropped_rides_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rides the drop rules remove to their own table and return it."""
    lake = lake_for(spark, data_dir)
    lake.overwrite(S.DROPPED_RIDES, R.dropped_rides(_raw(spark, data_dir)))
    return lake.read(S.DROPPED_RIDES)


def duplicate_rides_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_rides(_raw(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bronze_column_profile(_raw(spark, data_dir))


def daily_summary_from_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_summary_from_lineitem(read_source(spark, data_dir, "lineitem"))


# -- zones --------------------------------------------------------------------
def zone_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the zone bronze table and return the validated zone view."""
    use_utc(spark)
    return Z.run_zones(spark, source(data_dir, "taxi_zones"), lake_for(spark, data_dir))


def zone_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_rule_metrics(_zones(spark, data_dir))


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_name_conflicts(_zones(spark, data_dir))


# -- published tables ---------------------------------------------------------
def table_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Ten rows of the published bronze ride table, looked up by database and table name."""
    lake = lake_for(spark, data_dir)
    rides_bronze_batch(spark, data_dir)
    return lake.table(S.RIDES_BRONZE.name).select(*S.BRONZE_SCHEMA.fieldNames()).limit(rows)


def table_and_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on the published ride and zone tables, read back from the catalog."""
    lake = lake_for(spark, data_dir)
    rides_bronze_batch(spark, data_dir)
    zone_lookup_refresh(spark, data_dir)
    return catalog_comments(spark, lake, [S.RIDES_BRONZE.name, S.ZONES_BRONZE.name, S.ZONES_SILVER])


def catalog_comments(spark: SparkSession, lake: Lake, names: list[str]) -> DataFrame:
    """One row per commented table, view or column among ``names``, read from the catalog."""
    rows = []
    for name in names:
        qualified = lake.qualified(name)
        table = spark.catalog.getTable(qualified)
        if table.description:
            rows.append((qualified, None, table.description))
        for col in spark.catalog.listColumns(qualified):
            if col.description:
                rows.append((qualified, col.name, col.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


# -- events -------------------------------------------------------------------
def events_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event per (user_id, event_type) by ``ts``; ties to the greatest event_id, then row."""
    return latest_per_key(read_source(spark, data_dir, "events"), EVENT_KEYS, EVENT_SEQUENCE)


# -- delivered ride files, read from the table of delivered lines -------------
def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "trip_deliveries")


def unparseable_delivery_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.unparseable_values(_deliveries(spark, data_dir))


def delivery_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every unparseable delivered value, with file, line and column, to its own table."""
    lake = lake_for(spark, data_dir)
    lake.overwrite(S.PARSE_ERRORS, D.parse_errors(_deliveries(spark, data_dir)))
    return lake.read(S.PARSE_ERRORS)


def late_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.late_deliveries(_deliveries(spark, data_dir))


def ride_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ride_versions(_deliveries(spark, data_dir))


def delivery_replay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.replay_steps(_deliveries(spark, data_dir))


def ride_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered correction that changed a ride's zone, distance or amount in silver."""
    return D.correction_log(_deliveries(spark, data_dir))


def silver_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: when its latest ride landed, and how many landed after the day."""
    return reviews.silver_freshness(D.backfill_silver(_deliveries(spark, data_dir)))


def daily_gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily gold summary as it stood at the end of each landing day."""
    return history.daily_gold_as_of(_deliveries(spark, data_dir))


def route_gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landing day changed in the route summary, from the stored feed."""
    return history.publish_route_changes(lake_for(spark, data_dir, "feed"), _deliveries(spark, data_dir))


def active_cabs_by_trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each day's summary of active cabs and drivers, and estimate those of the week and four weeks up to each day."""
    lake = lake_for(spark, data_dir, "activity")
    lake.overwrite(S.DAILY_ACTIVITY, activity.daily_activity(_raw(spark, data_dir)))
    return activity.trailing_activity(lake.read(S.DAILY_ACTIVITY))


def published_tables(spark: SparkSession, database: str, names: set[str]) -> DataFrame:
    """Those tables and views of ``database`` that ``names`` holds: kind, partition columns and row count read in a new session."""
    fresh = spark.newSession()
    rows = []
    for t in (t for t in spark.catalog.listTables(database) if t.name in names):
        qualified = f"{database}.{t.name}"
        kind = "view" if (t.tableType or "").upper() == "VIEW" else "table"
        parts = [c.name for c in spark.catalog.listColumns(qualified) if c.isPartition]
        rows.append((t.name, kind, parts, fresh.table(qualified).count()))
    return spark.createDataFrame(
        rows, "table_name string, kind string, partition_columns array<string>, row_count bigint"
    )
