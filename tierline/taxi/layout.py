"""A layout of the rides in which one zone, or one day, is read from a small part of the table.

Partition folders serve one column only.  Here the zones are dealt into strips of
about equal numbers of rides, and each strip is ordered by pickup time.  With as many
strips as a strip has blocks, a zone lies in the blocks of one strip, and a day in
a few blocks of each: about the square root of all blocks either way.  Parquet keeps each
block's least and greatest values, so a plain filter skips the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.plans.tables import Lake, TableSpec
from tierline.taxi import schemas as S

RIDES_BY_ZONE_AND_TIME = TableSpec("rides_by_zone_and_time", S.SILVER_SCHEMA, block_rows=10_000)


def by_zone_and_time(rides: DataFrame, block_rows: int) -> DataFrame:
    """``rides`` in the order of the layout, for blocks of ``block_rows`` rows.

    A zone with enough rides for a strip gets one to itself.
    """
    zones = rides.groupBy(F.col("PickupLocationId").alias("zone")).agg(F.count("*").alias("n"))
    # One row for each zone, so one task can put them in order
    earlier = Window.orderBy("zone").rowsBetween(Window.unboundedPreceding, -1)
    strip_rows = F.sqrt(F.sum("n").over(Window.partitionBy()) * block_rows)
    strips = zones.select(
        "zone", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / strip_rows).alias("strip"), (F.col("n") >= strip_rows).alias("alone")
    )
    placed = rides.join(strips, F.col("PickupLocationId").eqNullSafe(F.col("zone")))
    return placed.orderBy("strip", "alone", "PickupTime").select(*rides.columns)


def store_by_zone_and_time(lake: Lake, rides: DataFrame, spec: TableSpec = RIDES_BY_ZONE_AND_TIME) -> DataFrame:
    """Replace the table ``spec`` by ``rides`` in this layout; returns it."""
    conf, times = lake.spark.conf, "spark.sql.parquet.outputTimestampType"
    before = conf.get(times)
    conf.set(times, "TIMESTAMP_MICROS")  # Parquet keeps no least and greatest values of the default type
    try:
        lake.overwrite(spec, by_zone_and_time(rides, spec.block_rows))
    finally:
        conf.set(times, before)
    return lake.read(spec)


def blocks_read(stored: DataFrame, block_rows: int) -> DataFrame:
    """For each pickup zone and each pickup day: its rides, and how many of the table's blocks a filter on it reads.

    ``stored`` is read from files whose blocks hold ``block_rows`` rows, but for the last one of a file.
    """
    file_part = F.expr(f"_metadata.row_index div {block_rows}").alias("block")
    rides = stored.select(
        F.col("_metadata.file_path").alias("file"), file_part,
        F.col("PickupLocationId").cast("bigint").alias("zone"), F.unix_date(F.to_date("PickupTime")).cast("bigint").alias("day"),
    )
    filters = ("zone", "day")
    ranges = rides.groupBy("file", "block").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in filters for f in (F.min, F.max)])

    def entry(name: str, at: str, **counts: int):
        return F.struct(F.lit(name).alias("filter"), F.col(at).alias("at"), *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in ("rows", "begin", "end")])

    # A value is read from the blocks that begin up to it, less those that end before it
    bounds = ranges.select(F.inline(F.array(*[e for c in filters for e in (entry(c, f"min_{c}", begin=1), entry(c, f"max_{c}", end=1))])))
    values = rides.select(F.inline(F.array(*[entry(c, c, rows=1) for c in filters])))
    found = values.unionByName(bounds).where("at is not null").groupBy("filter", "at").agg(*[F.sum(c).alias(c) for c in ("rows", "begin", "end")])
    up_to = Window.partitionBy("filter").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col("filter") == "zone", F.col("at").cast("string")).otherwise(F.date_from_unix_date(F.col("at").cast("int")).cast("string"))
    read = F.sum("begin").over(up_to) - F.sum("end").over(up_to) + F.col("end")
    return found.select("filter", value.alias("value"), "rows", F.lit(ranges.count()).cast("bigint").alias("blocks"), read.alias("blocks_read"))
