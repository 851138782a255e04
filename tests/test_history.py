"""Ride history and refresh modes over a few rides made up for the tests."""

import datetime as dt
from itertools import permutations

import pytest

from rides import FILE_1, FILE_2, ZONE_DDL, ZONES, write_csv
from tierline.operators.summaries import summarize
from tierline.plans.tables import Lake, TableSpec
from tierline.streaming.refresh import refresh_complete, refresh_incremental
from tierline.taxi import schemas as S
from tierline.taxi.deliveries import backfill_silver
from tierline.taxi.history import extend_history, publish_route_changes, refresh_history
from tierline.taxi.incremental import IncrementalRides

DAYS = [dt.datetime(2022, 3, d) for d in (3, 4, 5, 6)]


def version(day, amount, vendor=1):
    return (1, vendor, DAYS[0], DAYS[0], 7, 8, 2.0, amount, DAYS[day])


def spans(history):
    rows = history.where("not repeats").collect()
    return sorted((r.VendorId or 0, DAYS.index(r.valid_from), r.valid_to and DAYS.index(r.valid_to), r.TotalAmount) for r in rows)


def test_history_does_not_depend_on_the_order_of_files(spark):
    ddl = ", ".join(f"{n} {t}" for n, t in S.BUSINESS_FIELDS) + ", LandedAt timestamp"
    # The value 10 returns after 20, is repeated, and has two lines in its first file; one ride has no vendor.
    files = [[version(0, 10.0), version(0, 5.0)], [version(1, 20.0), version(1, 1.0, None)], [version(2, 10.0), version(3, 10.0)]]
    for order in list(permutations(files))[::2] + [[sum(files, [])]]:
        history = None
        for file in order:
            history = extend_history(history, spark.createDataFrame(file, ddl))
        assert spans(history) == [(0, 1, None, 1.0), (1, 0, 1, 10.0), (1, 1, 2, 20.0), (1, 2, None, 10.0)]


def test_history_table_grows_by_new_files_and_ends_as_silver(spark, scratch):
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    pipe = IncrementalRides(spark, f"{scratch}/landing", Lake(spark, f"{scratch}/lake"), lambda: zones)
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, DAYS[0])
    pipe.run()
    assert refresh_history(pipe).count() == 4
    write_csv(f"{scratch}/landing", "b.csv", FILE_2, DAYS[1])
    pipe.run()
    history = refresh_history(pipe)
    assert sorted((r.RideId, r.VendorId, r.TotalAmount) for r in history.where("valid_to is not null").collect()) == [(1, 1, 10.0)]
    current = history.where("valid_to is null").select(*S.BUSINESS_COLUMNS)
    assert sorted(current.collect()) == sorted(pipe.silver().select(*S.BUSINESS_COLUMNS).collect())
    version_before = pipe.lake.latest(S.RIDE_HISTORY.name)["version"]
    refresh_history(pipe)
    assert pipe.lake.latest(S.RIDE_HISTORY.name)["version"] == version_before


def test_incremental_table_refuses_a_source_that_is_replaced(spark, scratch):
    lake, rows = Lake(spark, scratch), spark.range(5).coalesce(1)
    whole, grown = TableSpec("whole", rows.schema), TableSpec("grown", rows.schema)
    lake.overwrite(whole, rows)
    with pytest.raises(ValueError, match="whole"):
        refresh_incremental(lake, whole, TableSpec("refused"))
    assert lake.latest("refused") is None
    for total in (5, 10):
        lake.append(grown, rows)
        assert refresh_incremental(lake, grown, TableSpec("copy")) == 5
        assert refresh_complete(lake, grown, TableSpec("all")) == total
    assert refresh_incremental(lake, grown, TableSpec("copy")) == 0


def test_route_feed_grows_by_landing_days_and_replays_to_the_last_state(spark, scratch, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "trip_deliveries.parquet"))
    lake = Lake(spark, scratch)
    first = publish_route_changes(lake, lines.where("to_date(landed_at) <= date'2024-02-15'")).count()
    feed = publish_route_changes(lake, lines)
    assert 0 < first < feed.count()
    assert sorted(feed.collect(), key=repr) == sorted(publish_route_changes(lake, lines).collect(), key=repr)
    state = {}
    for r in sorted(feed.collect(), key=lambda r: r.as_of):
        route = r.PickupLocationId, r.DropLocationId
        assert (route in state) == (r.change != "insert")
        state[route] = r
        if r.change == "delete":
            del state[route]
    gold = summarize(backfill_silver(lines), ["PickupLocationId", "DropLocationId"]).collect()
    assert {k: (r.TotalRides, round(r.TotalAmount, 6)) for k, r in state.items()} == {tuple(g[:2]): (g.TotalRides, round(g.TotalAmount, 6)) for g in gold}
