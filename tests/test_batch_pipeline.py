import pytest

from rides import FILE_1, FILE_2, RIDE_DDL, ZONE_DDL, ZONES
from tierline.operators.quality import ExpectationFailed
from tierline.plans.tables import Lake
from tierline.taxi import reports as R
from tierline.taxi import schemas as S
from tierline.taxi.batch import run_batch


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_two_files_rerun_full_recompute(spark, scratch):
    raw = f"{scratch}/raw"
    lake = Lake(spark, f"{scratch}/lake", "batch_case")
    spark.createDataFrame(FILE_1, RIDE_DDL).coalesce(1).write.parquet(raw)
    first = run_batch(spark, raw, lake)
    assert (first.bronze_rows, first.silver_rows) == (6, 4)
    spark.createDataFrame(FILE_2, RIDE_DDL).coalesce(1).write.mode("append").parquet(raw)
    run = run_batch(spark, raw, lake)
    assert run.bronze_rows == 9 and run.silver_rows == 6
    assert run.bronze().select("FileName").distinct().count() == 2
    g1 = rows_of(lake.read(S.GOLD_BY_LOCATION), "PickupLocationId", "DropLocationId", "TotalRides",
                 "TotalDistance", "TotalAmount")
    assert g1 == [(1, 2, 2, 5.0, 30.0), (2, 1, 1, 1.0, 5.0), (2, 2, 1, 2.5, 12.0), (3, 1, 1, 1.5, 8.0),
                  (99, 1, 1, 6.0, 30.0)]
    g2 = rows_of(lake.read(S.GOLD_BY_DATE), "PickupYear", "PickupMonth", "PickupDay", "TotalRides",
                 "TotalDistance", "TotalAmount")
    assert g2 == [(2022, 3, 1, 4, 8.5, 47.0), (2022, 3, 2, 2, 7.5, 38.0)]
    # Published by name, partitioned as declared, with comments.
    assert spark.table("batch_case.rides_silver").count() == 6
    bronze = spark.catalog.getTable("batch_case.rides_bronze")
    assert bronze.description == S.RIDES_BRONZE_COMMENT
    parts = [c.name for c in spark.catalog.listColumns("batch_case.rides_bronze") if c.isPartition]
    assert parts == ["VendorId"]
    history = lake.history(S.RIDES_SILVER.name).collect()
    assert [h.version for h in history] == [1, 0] and {h.operation for h in history} == {"overwrite"}


def test_failed_run_leaves_tables_unchanged(spark, scratch):
    raw = f"{scratch}/raw"
    lake = Lake(spark, f"{scratch}/lake")
    spark.createDataFrame(FILE_1, RIDE_DDL).coalesce(1).write.parquet(raw)
    run_batch(spark, raw, lake)
    before = sorted(tuple(r) for r in lake.read(S.RIDES_SILVER).collect())
    bad = [(None,) + FILE_1[0][1:12] + (-1.0,) + FILE_1[0][13:]]
    spark.createDataFrame(bad, RIDE_DDL).write.mode("append").parquet(raw)
    with pytest.raises(ExpectationFailed) as err:
        run_batch(spark, raw, lake)
    assert err.value.rule == "Valid_RideId"
    assert sorted(tuple(r) for r in lake.read(S.RIDES_SILVER).collect()) == before


def test_every_row_dropped_gives_empty_tables_with_schema(spark, scratch):
    raw = f"{scratch}/raw"
    lake = Lake(spark, f"{scratch}/lake")
    spark.createDataFrame([FILE_1[3], FILE_1[4]], RIDE_DDL).write.parquet(raw)
    run = run_batch(spark, raw, lake)
    assert run.silver_rows == 0
    assert run.silver().columns == S.SILVER_SCHEMA.fieldNames()
    assert lake.read(S.GOLD_BY_DATE).count() == 0


def test_zone_summary_merges_shared_names_and_drops_unknown_zones(spark):
    silver = spark.createDataFrame(FILE_1[:3] + FILE_2, RIDE_DDL)
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    got = rows_of(R.gold_by_zone(R.valid_raw_rides(silver), zones), "Zone", "Borough", "TotalRides")
    assert got == [("Alpha", "North", 2), ("Beta", "South", 3)]
    unmatched = R.zone_unmatched_rides(spark.createDataFrame(FILE_1, RIDE_DDL), zones)
    assert rows_of(unmatched, "PickupLocationId", "TotalRides") == [(99, 1)]
