import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rides import CSV_HEADER, FILE_1, FILE_2, ZONE_DDL, ZONES, write_csv
from tierline.plans.tables import Lake
from tierline.taxi import schemas as S
from tierline.taxi.incremental import IncrementalRides

LANDED_1 = dt.datetime(2022, 3, 3, 6, 0)
LANDED_2 = dt.datetime(2022, 3, 4, 6, 0)


def make_pipeline(spark, scratch, **options):
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    lake = Lake(spark, f"{scratch}/lake")
    return IncrementalRides(spark, f"{scratch}/landing", lake, lambda: zones, **options)


def keyed(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def stored_versions(pipe):
    """Current versions of bronze and silver; gold is recomputed on every run."""
    return [pipe.lake.latest(name)["version"] for name in ("rides_bronze_inc", "rides_silver_inc")]



def test_two_deliveries_upsert_by_key_and_refresh_gold(spark, scratch):
    pipe = make_pipeline(spark, scratch)
    # Odd text made up for the test: NA passenger count, padded tip amount.
    write_csv(f"{scratch}/landing", "yellow/2022/03/03/a.csv", FILE_1, LANDED_1,
              replace={"PassengerCount": "NA", "TipAmount": "  1.5 "})
    pipe.run()
    assert pipe.bronze().count() == 6
    write_csv(f"{scratch}/landing", "yellow/2022/03/04/b.csv", FILE_2, LANDED_2)
    pipe.run()
    silver = pipe.silver()
    assert silver.columns == S.SILVER_INC_SCHEMA.fieldNames()
    assert keyed(silver, "RideId", "VendorId", "PickupLocationId", "TotalAmount") == [
        (1, 1, 2, 12.0), (2, 1, 1, 20.0), (2, 2, 2, 5.0), (5, 1, 99, 30.0), (6, 1, 3, 8.0)
    ]
    g3 = keyed(pipe.gold_by_date(), "PickupYear", "PickupMonth", "PickupDay", "TotalRides", "TotalDistance",
               "TotalAmount")
    assert g3 == [(2022, 3, 1, 3, 6.5, 37.0), (2022, 3, 2, 2, 7.5, 38.0)]
    g4 = keyed(pipe.gold_by_zone(), "Zone", "Borough", "TotalRides", "TotalDistance", "TotalAmount")
    assert g4 == [("Alpha", "North", 1, 3.0, 20.0), ("Beta", "South", 3, 5.0, 25.0)]
    # The moved ride leaves no row in its old partition.
    assert pipe.silver_stored().where("RideId = 1 AND PickupLocationId = 1").count() == 0
    bronze = pipe.bronze()
    assert bronze.where(F.col("PassengerCount").isNull()).count() == 6
    assert bronze.where(F.col("TipAmount") == 1.5).count() == 6
    metrics = {(os.path.basename(r.FileName), r.rule): (r.passed_rows, r.failed_rows)
               for r in pipe.rule_metrics_by_file().collect()}
    assert metrics[("a.csv", "Valid_TotalAmount")] == (5, 1)
    assert metrics[("b.csv", "Valid_TotalAmount")] == (2, 1)
    assert metrics[("a.csv", "Valid_RideId")] == (6, 0)

    # A run with no new file leaves bronze and silver as they are.
    versions = stored_versions(pipe)
    pipe.run()
    assert stored_versions(pipe) == versions

    # A restart after the writes but before progress was saved replays the
    # last batch of each query; the replays write nothing.
    for query in ("bronze", "silver"):
        commits = f"{scratch}/lake/_checkpoints/{query}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
    pipe.run()
    assert stored_versions(pipe) == versions
    assert pipe.bronze().count() == 9
    history = pipe.lake.history(S.RIDES_BRONZE_INC.name).collect()
    assert [h.num_output_rows for h in history] == [3, 6]


def test_several_files_in_one_batch_still_latest_landing_wins(spark, scratch):
    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, LANDED_2)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run()
    assert keyed(pipe.silver(), "RideId", "VendorId", "TotalAmount") == [
        (1, 1, 12.0), (2, 1, 20.0), (2, 2, 5.0), (5, 1, 30.0), (6, 1, 8.0)
    ]


def test_reordered_header_is_refused(spark, scratch):
    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run()
    swapped = list(CSV_HEADER)
    i, j = swapped.index("TripDistance"), swapped.index("TotalAmount")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    write_csv(f"{scratch}/landing", "swapped.csv", FILE_2, LANDED_2, header=swapped)
    with pytest.raises(Exception) as err:
        pipe.run()
    assert "swapped.csv" in str(err.value)
    assert pipe.bronze().count() == 6


def test_missing_ride_id_fails_the_update_and_keeps_silver(spark, scratch):
    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run()
    before = keyed(pipe.silver(), "RideId", "VendorId", "TotalAmount")
    gold = keyed(pipe.gold_by_date(), "PickupYear", "PickupMonth", "PickupDay", "TotalRides")
    write_csv(f"{scratch}/landing", "b.csv", FILE_2[:1], LANDED_2, replace={"RideId": "", "TotalAmount": "-1"})
    with pytest.raises(Exception) as err:
        pipe.run()
    assert "Valid_RideId" in str(err.value)
    assert keyed(pipe.silver(), "RideId", "VendorId", "TotalAmount") == before
    assert keyed(pipe.gold_by_date(), "PickupYear", "PickupMonth", "PickupDay", "TotalRides") == gold


def test_strict_mode_names_file_and_column(spark, scratch):
    pipe = make_pipeline(spark, scratch, strict=True, max_files_per_trigger=1)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, LANDED_2, replace={"PassengerCount": "NA"})
    with pytest.raises(Exception) as err:
        pipe.run_bronze()
    assert "b.csv" in str(err.value) and "PassengerCount" in str(err.value)
    assert pipe.bronze().count() == 6


def test_change_view_stream_stops_on_missing_ride_id(spark, scratch):
    from tierline.taxi.streams import changes_to_table

    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run_bronze()
    assert changes_to_table(pipe, "changes").count() == 4
    # The only row of the next file lacks a ride id and breaks a drop rule too.
    write_csv(f"{scratch}/landing", "b.csv", FILE_2[:1], LANDED_2, replace={"RideId": "", "TotalAmount": "-1"})
    pipe.run_bronze()
    with pytest.raises(Exception) as err:
        changes_to_table(pipe, "changes")
    assert "Valid_RideId" in str(err.value)


def test_fused_run_gives_the_same_tables(spark, scratch):
    pipe = make_pipeline(spark, scratch, fused=True)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run()
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, LANDED_2)
    pipe.run()
    assert keyed(pipe.silver(), "RideId", "VendorId", "PickupLocationId", "TotalAmount") == [
        (1, 1, 2, 12.0), (2, 1, 1, 20.0), (2, 2, 2, 5.0), (5, 1, 99, 30.0), (6, 1, 3, 8.0)
    ]
    g4 = keyed(pipe.gold_by_zone(), "Zone", "Borough", "TotalRides", "TotalDistance", "TotalAmount")
    assert g4 == [("Alpha", "North", 1, 3.0, 20.0), ("Beta", "South", 3, 5.0, 25.0)]
    assert pipe.bronze().count() == 9
    versions = stored_versions(pipe)
    pipe.run()
    assert stored_versions(pipe) == versions


def test_backfill_replaces_silver_and_later_files_continue(spark, scratch):
    from tierline.taxi.deliveries import backfill_silver
    from rides import CSV_HEADER as HEADER, csv_text

    pipe = make_pipeline(spark, scratch)
    # The first delivery, as a table of delivered lines, is applied in one batch pass.
    lines = [("a.csv", LANDED_1, i + 2, *[csv_text(v) for v in r]) for i, r in enumerate(FILE_1)]
    ddl = "landing_file string, landed_at timestamp, line_no int, " + ", ".join(f"`{c}` string" for c in HEADER)
    deliveries = spark.createDataFrame(lines, ddl)
    pipe.backfill(backfill_silver(deliveries), deliveries)
    assert pipe.silver().count() == 4
    # Its file also lands, with the next one; only the next one is ingested.
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, LANDED_2)
    pipe.run()
    assert pipe.bronze().count() == 3
    assert keyed(pipe.silver(), "RideId", "VendorId", "PickupLocationId", "TotalAmount") == [
        (1, 1, 2, 12.0), (2, 1, 1, 20.0), (2, 2, 2, 5.0), (5, 1, 99, 30.0), (6, 1, 3, 8.0)
    ]


def test_old_files_and_changed_zones_reach_the_next_run(spark, scratch):
    from datetime import timedelta

    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, LANDED_2)
    pipe.run()
    before = pipe.bronze().count()
    write_csv(f"{scratch}/landing", "a late+file.csv", FILE_1, LANDED_2 - timedelta(days=21))
    pipe.run()
    assert pipe.bronze().count() == before + len(FILE_1)
    assert any(r.FileName.endswith("/a late+file.csv") for r in pipe.bronze().select("FileName").distinct().collect())
    zones, rides = pipe.gold_by_zone().count(), pipe.bronze().count()
    assert zones > 0
    pipe.zones = lambda: spark.createDataFrame([], make_pipeline(spark, scratch).zones().schema)
    pipe.run()
    assert pipe.gold_by_zone().count() == 0 and pipe.bronze().count() == rides


def test_gold_follows_changed_zones_after_a_replayed_batch(spark, scratch):
    pipe = make_pipeline(spark, scratch)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, LANDED_1)
    pipe.run()
    commits = f"{scratch}/lake/_checkpoints/silver/commits"
    for name in ("0", ".0.crc"):  # stopped before progress was saved
        os.remove(os.path.join(commits, name))
    zones = spark.createDataFrame([(i, "New", z, s) for i, _, z, s in ZONES], ZONE_DDL)
    pipe.zones = lambda: zones
    pipe.run()
    assert {r.Borough for r in pipe.gold_by_zone().collect()} == {"New"}
