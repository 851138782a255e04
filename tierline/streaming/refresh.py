"""Feeding one table from another, as a whole or by its new rows only.

A *complete* table is recomputed from everything its source holds.  An
*incremental* table receives each new source row once, so its source must grow
by appends: a complete source is refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.plans.tables import Lake, TableSpec
from tierline.streaming.runs import run_to_completion, start_foreach_batch


def refresh_complete(lake: Lake, source: TableSpec, target: TableSpec) -> int:
    """Replace ``target`` with all rows of ``source``; returns rows written."""
    return lake.overwrite(target, lake.read(source))


def refresh_incremental(lake: Lake, source: TableSpec, target: TableSpec) -> int:
    """Append the rows that ``source`` gained since the last call to ``target``; returns rows written.

    ``target`` gets a column ``LoadBatch``, by which a repeated batch finds its rows.
    """
    written = []

    def append(batch: DataFrame, batch_id: int) -> None:
        written.append(lake.append(target, batch.withColumn("LoadBatch", F.lit(batch_id).cast("bigint")), batch_id))

    stream = lake.stream(source)
    run_to_completion(start_foreach_batch(stream, append, lake.checkpoint(f"{source.name}-{target.name}")))
    return sum(written)
