"""Rides stored by zone and time: the files' own ranges show how little a lookup reads."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tierline.plans.tables import Lake, TableSpec
from tierline.taxi import layout
from tierline.taxi import schemas as S

START = dt.datetime(2024, 1, 1)


def test_lookups_read_about_the_square_root_of_all_blocks(spark, scratch):
    # Made up for the test: one zone holds a third of the rides, and some rides lack a zone or a time
    rng = random.Random(3)
    rides = [(i, rng.choice([7, rng.randrange(1, 120), rng.choice([7, rng.randrange(1, 120), None])]),
              rng.choice([None] + 30 * [START + dt.timedelta(minutes=rng.randrange(90 * 1440))])) for i in range(20_000)]
    rides += rides[:50]
    df = spark.createDataFrame(rides, "RideId int, PickupLocationId int, PickupTime timestamp").repartition(8)
    df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in S.SILVER_SCHEMA])
    spec, lake = TableSpec("laid_out", S.SILVER_SCHEMA, block_rows=100), Lake(spark, scratch)
    stored = layout.store_by_zone_and_time(lake, df, spec)
    assert stored.exceptAll(df).count() == 0 and stored.count() == len(rides)

    blocks = []
    for path in glob.glob(f"{lake.current_path(spec)}/*.parquet"):
        footer = pq.ParquetFile(path).metadata
        place = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
        for g in range(footer.num_row_groups):
            assert footer.row_group(g).num_rows <= 100
            blocks.append([footer.row_group(g).column(place[c]).statistics for c in ("PickupLocationId", "PickupTime")])
    found = layout.blocks_read(stored, 100).collect()
    for name, column, of in (("zone", 0, lambda r: r[1]), ("day", 1, lambda r: r[2] and r[2].date())):
        rows = {r.value: r for r in found if r.filter == name}
        values = [of(r) for r in rides if of(r) is not None]
        assert set(rows) == {str(v) for v in values}
        for v in set(values):
            ranges = [(s[column].min, s[column].max) for s in blocks if s[column].has_min_max]
            if name == "day":
                ranges = [(a.date(), b.date()) for a, b in ranges]
            read = sum(a <= v <= b for a, b in ranges)
            assert (rows[str(v)].rows, rows[str(v)].blocks, rows[str(v)].blocks_read) == (values.count(v), len(blocks), read)
        assert sum(r.blocks_read for r in rows.values()) / len(rows) <= 3 * len(blocks) ** 0.5
