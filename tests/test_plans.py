"""Physical plans: filters and columns reach the scan, zones are broadcast, no Python in hot paths."""

import datetime as dt

from rides import FILE_1, ZONE_DDL, ZONES, write_csv
from tierline.plans.tables import Lake, TableSpec
from tierline.taxi import jobs, reports as R
from tierline.taxi.batch import silver_rides, typed_rides
from tierline.taxi.incremental import IncrementalRides
from tierline.sources.files import read_files


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    raw = read_files(spark, str(data_root / "sf0.01" / "taxi_trips.parquet"))
    p = plan(R.gold_by_month(silver_rides(typed_rides(raw))))
    pushed = p.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "GreaterThan(TotalAmount,0.0)" in pushed and "IsNotNull(TripDistance)" in pushed
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "CabNumber" not in schema and "FareAmount" not in schema


def test_zone_join_broadcasts_the_checked_zone_list(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    p = plan(jobs.gold_by_zone_batch(spark, data_dir))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_no_python_functions_in_report_plans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    for name in ("gold_by_date", "top_routes_per_day", "ride_version_summary", "events_latest_by_key",
                 "distinct_cabs_by_day", "late_deliveries_report", "delivery_replay_upsert"):
        df = getattr(jobs, name)(spark, data_dir)
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, name


def test_latest_per_key_combines_map_side(spark, data_root):
    df = jobs.events_latest_by_key(spark, str(data_root / "sf0.01"))
    p = plan(df)
    assert "partial_max" in p


def executed_plans(spark, action):
    """The plans of everything that ``action`` ran."""
    store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()  # a marker: earlier runs are reported before it
    seen = store.executionsCount()
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    found = store.executionsList()
    return [found.apply(i).physicalPlanDescription() for i in range(seen, found.size())]


def test_tables_of_few_partitions_are_written_without_sorting(spark, scratch):
    rides = spark.range(1000, numPartitions=2).selectExpr("id", "id % 3 AS VendorId")
    spec = TableSpec("rides", rides.schema, ("VendorId",), spread_rows=True)
    plans = executed_plans(spark, lambda: Lake(spark, scratch).overwrite(spec, rides))
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]
    assert writes and not any("Sort" in p for p in writes)
    stored = Lake(spark, scratch).read(spec)
    assert stored.count() == 1000 and len(stored.inputFiles()) == 6


def test_upsert_caches_no_whole_rides(spark, scratch):
    write_csv(f"{scratch}/landing", "a.csv", FILE_1, dt.datetime(2022, 3, 3))
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    pipe = IncrementalRides(spark, f"{scratch}/landing", Lake(spark, f"{scratch}/lake"), lambda: zones)
    plans = executed_plans(spark, pipe.run)
    cached = [p for p in plans if "InMemoryTableScan" in p]
    assert cached and not any("CabNumber" in p for p in cached)
