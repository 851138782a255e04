"""Small batches are stored beside the snapshot of an upsert target.  All rides are made up for the tests."""

import datetime as dt
import os

from rides import  ride
from tierline.plans.tables import Lake, TableSpec
from tierline.taxi import schemas as S

FIRST = [ride(i, None if i % 5 else 1, "2022-03-01 08:00", 1 + i % 3, 2, 2.0, 10.0) for i in range(1, 101)]


def modified(folder):
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, files in os.walk(folder) if "_changes" not in d for f in files}


def test_uncommitted_changes_are_not_read(spark, scratch):
    lake = Lake(spark, scratch)
    rows = spark.createDataFrame([(i, None, 0) for i in range(20)], "RideId int, VendorId int, PickupLocationId int")
    stored = rows.selectExpr(*[f"{f.name}" if f.name in rows.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in S.SILVER_INC_STORED])
    lake.write_snapshot(S.RIDES_SILVER_INC, stored, 0)
    new = stored.where("RideId = 3").selectExpr(*[c if c != "PickupLocationId" else "7 AS PickupLocationId" for c in stored.columns])
    assert lake.takes_changes(S.RIDES_SILVER_INC, new)
    record, lake.record = lake.record, lambda *args, **kwargs: None  # stopped before the commit
    lake.write_changes(S.RIDES_SILVER_INC, new, 1)
    assert lake.read(S.RIDES_SILVER_INC).where("PickupLocationId = 7").count() == 0
    lake.record = record
    assert lake.write_changes(S.RIDES_SILVER_INC, new, 1) == 1 and lake.write_changes(S.RIDES_SILVER_INC, new, 1) == 0
    assert lake.read(S.RIDES_SILVER_INC).where("PickupLocationId = 7").count() == 1 and lake.read(S.RIDES_SILVER_INC).count() == 20


def test_a_small_write_by_many_values_is_spread_over_tasks(spark, scratch):
    lake, spec = Lake(spark, scratch), TableSpec("spread", partition_by=("place",))
    lake.overwrite(spec, spark.range(400).selectExpr("id", "id % 100 AS place"))
    files = [f for _, _, found in os.walk(lake.current_path(spec)) for f in found if f.startswith("part-")]
    assert len(files) == 100 and len({f.split("-")[1] for f in files}) > 1


def test_a_view_over_stored_changes_shows_later_ones(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", "later_changes")
    spec = TableSpec("amounts", spark.range(0).selectExpr("id", "id AS amount", "id AS place").schema, ("place",), keys=("id",))
    lake.write_snapshot(spec, spark.range(100).selectExpr("id", "0L AS amount", "id % 3 AS place"), 0)
    for batch in (1, 2, 3):
        lake.write_changes(spec, spark.range(batch).selectExpr("id", f"{batch}L AS amount", "7L AS place"), batch)
        for rows in (lake.read(spec), lake.table(spec.name)):
            assert rows.count() == 100 and [r.amount for r in rows.where("amount > 0").collect()] == [batch] * batch
