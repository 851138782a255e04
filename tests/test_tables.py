import pytest
from pyspark.sql import functions as F

from tierline.plans.storage import write_new_file
from tierline.plans.tables import Lake, TableSpec

SPEC = TableSpec("events", partition_by=("kind",))


def batch(spark, batch_id, n):
    return spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(n)], "id int, kind string").withColumn(
        "LoadBatch", F.lit(batch_id).cast("bigint")
    )


def test_append_is_idempotent_per_batch(spark, scratch):
    lake = Lake(spark, scratch, "tables_case")
    assert lake.append(SPEC, batch(spark, 0, 4), 0) == 4
    assert lake.append(SPEC, batch(spark, 0, 4), 0) == 0
    # A stop after the rows were written but before the write was recorded:
    # the replay records the rows it finds instead of writing them again.
    write_new_file(spark, f"{scratch}/_started/events/1", "")
    lake._write(SPEC, batch(spark, 1, 3), lake.location("events"), "append")
    assert lake.append(SPEC, batch(spark, 1, 3), 1) == 3
    assert lake.read(SPEC).count() == 7
    assert [r.num_output_rows for r in lake.history("events").collect()] == [3, 4]
    # A fresh lake object reads the same commit log back from storage.
    again = Lake(spark, scratch, "tables_case")
    assert again.committed("events", 1) and not again.committed("events", 2)
    assert spark.table("tables_case.events").count() == 7


def test_snapshots_alternate_slots_and_keep_the_last_committed(spark, scratch):
    lake = Lake(spark, scratch)
    spec = TableSpec("target")
    lake.write_snapshot(spec, spark.range(3), 0)
    first = lake.current_path(spec)
    lake.write_snapshot(spec, lake.read(spec).union(spark.range(3, 5)), 1)
    second = lake.current_path(spec)
    assert first != second and lake.read(spec).count() == 5
    assert lake.write_snapshot(spec, spark.range(100), 1) == 0
    assert lake.read(spec).count() == 5
    assert [r.operation for r in lake.history("target").collect()] == ["upsert", "upsert"]


def test_replayed_append_writes_only_the_missing_rows(spark, scratch):
    lake = Lake(spark, scratch)
    write_new_file(spark, f"{scratch}/_started/events/0", "")
    lake._write(SPEC, batch(spark, 0, 4), lake.location("events"), "append")
    whole = batch(spark, 0, 10).union(batch(spark, 0, 1))  # with a repeated row
    assert lake.append(SPEC, whole, 0) == 11
    assert sorted(r.id for r in lake.read(SPEC).collect()) == [0, 0, *range(1, 10)]


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    lake = Lake(spark, scratch, "failed_case")
    spec = TableSpec("numbers")
    lake.overwrite(spec, spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        lake.overwrite(spec, spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("bigint").alias("id")))
    assert lake.read(spec).count() == spark.table("failed_case.numbers").count() == 5


def test_readers_see_every_new_version(spark, scratch):
    lake, other = Lake(spark, scratch, "versions_case"), Lake(spark, scratch)
    spec = TableSpec("numbers")
    for n in (3, 5, 4, 6):
        lake.overwrite(spec, spark.range(n))
        lake.append(TableSpec("log"), batch(spark, n, n), n)
        assert other.read(spec).count() == spark.table("versions_case.numbers").count() == n
    assert spark.table("versions_case.log").count() == 18


def test_an_append_does_not_list_the_files_of_earlier_ones(spark, scratch):
    lake = Lake(spark, scratch, f"listed_{scratch.rsplit('-', 1)[-1]}")
    for i in range(4):
        lake.append(SPEC, batch(spark, i, 4), i)
    assert lake.table("events").count() == 16
    found = spark.sparkContext._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    before = found.getCount()
    lake.append(SPEC, batch(spark, 4, 4), 4)
    assert found.getCount() == before
    assert lake.table("events").count() == 20


def test_a_partitioned_write_reads_small_shares(spark, scratch):
    megabytes = 20 * spark.sparkContext.defaultParallelism
    rows = spark.range(megabytes).select("id", F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 1_000_000)).alias("text"))
    writer = rows.coalesce(1).write.option("compression", "none").option("parquet.enable.dictionary", "false")
    writer.option("parquet.block.row.count.limit", 1).parquet(f"{scratch}/source")
    read = spark.read.parquet(f"{scratch}/source").select((F.col("id") % 2).alias("kind"), F.spark_partition_id().alias("task"))
    lake = Lake(spark, f"{scratch}/lake")
    lake.overwrite(SPEC, read)
    shares = spark.read.parquet(lake.current_path(SPEC)).groupBy("task").count()
    assert shares.agg(F.sum("count"), F.max("count") <= 17).first() == (megabytes, True)
