"""Streaming views and running aggregates over the ride delivery stream.

Each function starts a checkpointed streaming query in triggered mode, lets it
process what has landed, and returns the table it maintains.  Rerunning
continues from the checkpoint, so nothing is counted twice across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.dates import hour_bucket
from tierline.operators.changes import apply_changes
from tierline.operators.quality import drop_violations, rule_metrics
from tierline.plans.tables import TableSpec
from tierline.streaming.runs import run_to_completion
from tierline.taxi import schemas as S
from tierline.taxi.incremental import IncrementalRides
from tierline.taxi.zones import valid_zones


def _changes_to(pipe: IncrementalRides, spec: TableSpec, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``finish`` of the change view over new bronze rows to a table, and each batch's rule counts to another."""
    lake, counts = pipe.lake, TableSpec(f"{spec.name}_rules")

    def append(new_rows: DataFrame, batch_id: int) -> None:
        numbered = F.lit(batch_id).cast("bigint")
        lake.append(spec, finish(pipe.changes_view(new_rows)).withColumn("LoadBatch", numbered), batch_id)
        lake.append(counts, rule_metrics(new_rows, S.RIDE_RULES).withColumn("LoadBatch", numbered), batch_id)

    if pipe.bronze_ready():
        run_to_completion(pipe.follow_bronze(append, spec.name))
    if lake.latest(spec.name) is None:
        like = finish(pipe.changes_view(pipe.bronze()))
        return pipe.spark.createDataFrame([], like.schema)
    return lake.read(spec).drop("LoadBatch")


def changes_to_table(pipe: IncrementalRides, name: str) -> DataFrame:
    """Run the change view over new bronze rows and append its rows to table ``name``.

    Table ``<name>_rules`` gets the passed and failed rows of every rule for each batch.
    """
    return _changes_to(pipe, TableSpec(name), lambda view: view)


def zone_enrichment_to_table(pipe: IncrementalRides, zones: DataFrame, name: str) -> DataFrame:
    """Each valid ride change joined to its pickup zone (static lookup, broadcast when small)."""
    z = valid_zones(zones).select("LocationId", "Zone", "Borough")

    def enriched(view: DataFrame) -> DataFrame:
        return view.join(z, view["PickupLocationId"] == z["LocationId"]).select(
            "RideId", "VendorId", "PickupTime", "PickupLocationId", "TotalAmount", "Zone", "Borough"
        )

    return _changes_to(pipe, TableSpec(name), enriched)


def rule_totals_stream(pipe: IncrementalRides, name: str) -> DataFrame:
    """Running passed / failed totals per ride rule over every delivered line.

    A stateful streaming aggregation over the landing folder; the totals live
    in the query's state store and the table is replaced after each batch.
    """
    spec = TableSpec(name)
    totals = rule_metrics(pipe.bronze_stream(), S.RIDE_RULES).select("rule", "passed_rows", "failed_rows")

    def handler(batch: DataFrame, batch_id: int) -> None:
        pipe.lake.overwrite(spec, batch, batch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handler)
        .option("checkpointLocation", pipe.lake.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return pipe.lake.read(spec)


def hourly_pickups_stream(pipe: IncrementalRides, name: str) -> DataFrame:
    """Streaming count of valid delivered lines per pickup zone and UTC pickup hour.

    No watermark: a late line still lands in its own hour however late it is.
    The query emits only the groups a batch changed (update mode), and those
    are upserted into the table by (zone, hour), newest batch winning.
    """
    spec = TableSpec(name)
    keys = ["PickupLocationId", "pickup_hour"]
    counts = (
        drop_violations(pipe.bronze_stream(), S.DROP_RULES)
        .where(F.col("PickupTime").isNotNull())
        .groupBy("PickupLocationId", hour_bucket("PickupTime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("TotalAmount").alias("amount"))
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        current = pipe.lake.read(spec) if pipe.lake.latest(spec.name) else None
        pipe.lake.write_snapshot(spec, apply_changes(current, changes, keys, ["_batch"]), batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", pipe.lake.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return pipe.lake.read(spec).select(*keys, "lines", "amount")
