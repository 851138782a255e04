"""Incremental ride pipeline: landed CSV files -> bronze -> change view -> upserted silver -> gold.

Two streaming queries, each with its own checkpoint:

1. *Bronze ingest* reads only CSV files not read before (tracked by path),
   types every field and appends the lines to the bronze table, partitioned
   by vendor, stamped with source file, load time and the file's landing
   (modification) time.  A file whose header differs from the fixed column
   order is refused.
2. *Silver upsert* reads the bronze rows added since its last run, applies the
   ride rules (per-file rule counts are kept in a metrics table; a missing or
   non-positive ``RideId`` aborts the batch before anything is written), adds
   pickup date parts and upserts the surviving changes into silver by
   ``(RideId, VendorId)``: the version from the latest-landed file wins, ties
   within a file go to the greatest business values.  Both gold tables are
   then recomputed from the new silver.

Every write is committed through the lake's history, keyed by micro-batch id,
so a restarted query that replays a batch writes nothing twice.  Silver is a
snapshot: a new version is written beside the current one and published only
when committed.  A batch that changes few rides is stored beside the snapshot
instead, and merged when reading.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.dates import use_utc
from tierline.operators.changes import merge_changes
from tierline.operators.quality import Expectation, ExpectationFailed, drop_violations, expect, rule_metrics
from tierline.operators.summaries import summarize
from tierline.plans.tables import Lake, TableSpec
from tierline.sources.files import csv_header, relative_file, stream_csv_text
from tierline.streaming.runs import CONTINUOUS, TRIGGERED, run_to_completion, start_following, start_foreach_batch
from tierline.taxi import reports as R
from tierline.taxi import schemas as S
from tierline.taxi.deliveries import change_rows, first_unparseable, typed_rides

CSV_SCHEMA = TableSpec("ride_csv_schema", published=False)
FILE_LIST = T.StructType([T.StructField("landing_file", T.StringType())])
BACKFILLED_FILES = TableSpec("ride_backfilled_files", FILE_LIST, published=False)
WITHDRAWN_FILES = TableSpec("ride_withdrawn_files", FILE_LIST, published=False)


@dataclass
class IncrementalRides:
    """The incremental ride pipeline over CSV files landing under ``landing``.

    ``zones`` returns the validated zone view (loaded before the rides) used
    for the zone summary.  ``max_files_per_trigger`` bounds how many files one
    micro-batch takes (``None``: all that have landed).  ``strict`` refuses a
    batch holding any value that does not parse as its declared type, naming
    the file and column.  ``fused`` runs one streaming query that appends each
    micro-batch to bronze and upserts the same rows into silver, so bronze is
    neither listed nor read again (use one mode per lake: the history keys
    writes by the batch ids of the query that made them).  ``rules`` decide which
    rows become changes; after a change of the rules, rebuild silver.
    """

    spark: SparkSession
    landing: str
    lake: Lake
    zones: Callable[[], DataFrame]
    max_files_per_trigger: int | None = None
    strict: bool = False
    fused: bool = False
    rules: tuple[Expectation, ...] = S.RIDE_RULES
    _names: list[str] | None = field(default=None, repr=False)
    _gold_is_fresh: bool = field(default=False, repr=False)

    # -- schema ----------------------------------------------------------------
    def csv_columns(self) -> list[str]:
        """Delivery header names, taken once from the first-landed file and then kept fixed.

        Every later file must have this header; values are typed from text by
        the declared ride types, so only the names and their order are fixed here.
        """
        if self._names is None:
            if self.lake.latest(CSV_SCHEMA.name) is None:
                names = csv_header(self.spark, self.landing)
                header = self.spark.createDataFrame(
                    list(enumerate(names, start=1)), "position int, column_name string"
                )
                self.lake.overwrite(CSV_SCHEMA, header.coalesce(1))
            rows = self.spark.read.parquet(self.lake.current_path(CSV_SCHEMA)).orderBy("position").collect()
            self._names = [r["column_name"] for r in rows]
        return self._names

    # -- bronze ----------------------------------------------------------------
    def bronze_stream(self) -> DataFrame:
        """Newly landed lines, typed, with source file, load time and landing time.

        Files that a backfill held are skipped, since it already applied them, and so
        are withdrawn ones.
        """
        text = stream_csv_text(self.spark, self.landing, self.csv_columns(), self.max_files_per_trigger)
        for done in (BACKFILLED_FILES, WITHDRAWN_FILES):
            if self.lake.latest(done.name) is not None:
                text = text.join(self.lake.read(done), relative_file("FileName", self.landing) == F.col("landing_file"), "left_anti")
        keep = ("FileName", "CreatedOn", "LandedAt")
        if self.strict:
            return text
        return typed_rides(text, keep)

    def _bronze_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.strict:
            if self.lake.committed(S.RIDES_BRONZE_INC.name, batch_id):
                return
            bad = first_unparseable(batch)
            if bad is not None:
                file, column, value = bad
                raise ValueError(
                    f"delivered file {file} holds a value that does not parse in column {column}: {value!r}"
                )
            batch = typed_rides(batch, ("FileName", "CreatedOn", "LandedAt"))
        rows = batch.withColumn("LoadBatch", F.lit(batch_id).cast("bigint"))
        self.lake.append(S.RIDES_BRONZE_INC, rows.select(*S.BRONZE_INC_SCHEMA.fieldNames()), batch_id)

    def start_bronze(self, mode: str = TRIGGERED, interval: str = "2 seconds"):
        return start_foreach_batch(
            self.bronze_stream(), self._bronze_batch, self.lake.checkpoint("bronze"), mode, interval
        )

    # -- change view -----------------------------------------------------------
    def follow_bronze(
        self, handler: Callable[[DataFrame, int], None], name: str, mode: str = TRIGGERED, interval: str = "2 seconds"
    ):
        """Start query ``name``, which gives ``handler`` the bronze rows added since its last run."""
        return start_following(self.lake, S.RIDES_BRONZE_INC, handler, self.lake.checkpoint(name), mode, interval)

    def changes_view(self, new_rows: DataFrame) -> DataFrame:
        """The unstored change view over new bronze rows: rules applied, date parts added.

        A row violating ``Valid_RideId`` stops whoever reads the view with an error
        naming the rule; rows breaking a drop rule are left out.
        """
        view, _ = expect(change_rows(new_rows), self.rules, "ride_changes")
        return view.select(*S.SILVER_INC_SCHEMA.fieldNames())

    # -- silver upsert -----------------------------------------------------------
    def silver_stored(self) -> DataFrame:
        return self.lake.read(S.RIDES_SILVER_INC)

    def silver(self) -> DataFrame:
        """Upserted silver rides, one per (RideId, VendorId)."""
        return self.silver_stored().select(*S.SILVER_INC_SCHEMA.fieldNames())

    def _silver_batch(self, batch: DataFrame, batch_id: int) -> None:
        lake = self.lake
        if lake.committed(S.RIDES_SILVER_INC.name, batch_id):
            self.refresh_gold()  # the zones may have changed since
            return
        # Bronze is read again for each step, only in the columns it needs: cached, a task's share takes many times its size.
        rows = change_rows(batch)
        # Per-file rule counts: a few rows per file, kept in memory for the
        # fail check and the metrics append.
        metrics = rule_metrics(rows, self.rules, by=["FileName"]).persist()
        failed = (
            metrics.where(F.col("rule") == S.VALID_RIDE_ID.name)
            .agg(F.coalesce(F.sum("failed_rows"), F.lit(0)).alias("n"))
            .first()["n"]
        )
        if failed:
            metrics.unpersist()
            raise ExpectationFailed(S.VALID_RIDE_ID.name, int(failed))
        lake.append(S.RULE_METRICS_INC, metrics.withColumn("LoadBatch", F.lit(batch_id).cast("bigint")), batch_id)
        metrics.unpersist()
        changes = drop_violations(rows, self.rules).select(*S.SILVER_INC_STORED.fieldNames())
        current = lake.read(S.RIDES_SILVER_INC) if lake.latest(S.RIDES_SILVER_INC.name) else None
        untouched, changed = merge_changes(current, changes, S.RIDE_KEYS, S.RIDE_SEQUENCE, S.RIDE_TIE_BREAK)
        if lake.takes_changes(S.RIDES_SILVER_INC, changes):
            lake.write_changes(S.RIDES_SILVER_INC, changed, batch_id)
        else:
            merged = changed if untouched is None else untouched.unionByName(changed)
            lake.write_snapshot(S.RIDES_SILVER_INC, merged, batch_id)
        self.refresh_gold(batch_id)

    def _fused_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._bronze_batch(batch, batch_id)
            typed = typed_rides(batch, ("FileName", "CreatedOn", "LandedAt")) if self.strict else batch
            self._silver_batch(typed, batch_id)
        finally:
            batch.unpersist()

    def start_fused(self, mode: str = TRIGGERED, interval: str = "2 seconds"):
        return start_foreach_batch(
            self.bronze_stream(), self._fused_batch, self.lake.checkpoint("fused"), mode, interval
        )

    def refresh_gold(self, batch_id: int | None = None) -> None:
        """Recompute both incremental gold tables from the current silver."""
        silver = self.silver()
        tables = {S.GOLD_BY_DATE_INC: summarize(silver, R.DATE_KEYS), S.GOLD_BY_ZONE: R.gold_by_zone(silver, self.zones())}
        with ThreadPoolExecutor(len(tables)) as pool:  # both are small, so they are written side by side
            for written in [pool.submit(inheritable_thread_target(self.spark)(self.lake.overwrite), t, rows, batch_id) for t, rows in tables.items()]:
                written.result()
        self._gold_is_fresh = True

    def start_silver(self, mode: str = TRIGGERED, interval: str = "2 seconds"):
        return self.follow_bronze(self._silver_batch, "silver", mode, interval)

    # -- runs --------------------------------------------------------------------
    def run_bronze(self) -> None:
        """Triggered bronze ingest: load every newly landed file, then stop."""
        use_utc(self.spark)
        run_to_completion(self.start_bronze())

    def bronze_ready(self) -> bool:
        """Whether bronze holds a committed write.

        The upsert stream starts only then, since it has nothing to follow before.
        """
        return self.lake.latest(S.RIDES_BRONZE_INC.name) is not None

    def run_silver(self) -> None:
        """Triggered upsert of the bronze rows added since the last run, then gold."""
        use_utc(self.spark)
        if self.bronze_ready():
            run_to_completion(self.start_silver())

    def run(self) -> None:
        """One triggered run: ingest new files, upsert their rows, and recompute both gold tables.

        Without a new file, bronze and silver stay as they are; gold is still
        recomputed, since the zones may have changed.
        """
        self._gold_is_fresh = False
        if self.fused:
            use_utc(self.spark)
            run_to_completion(self.start_fused())
        else:
            self.run_bronze()
            self.run_silver()
        if not self._gold_is_fresh and self.lake.latest(S.RIDES_SILVER_INC.name) is not None:
            self.refresh_gold()

    def start_continuous(self, interval: str = "2 seconds", poll_seconds: float = 1.0) -> list:
        """Keep both queries running, picking up files as they land; stop them with ``query.stop()``.

        Returns once the upsert query is running, which is after the first
        bronze write (see :meth:`bronze_ready`).
        """
        use_utc(self.spark)
        if self.fused:
            return [self.start_fused(CONTINUOUS, interval)]
        bronze = self.start_bronze(CONTINUOUS, interval)
        while not self.bronze_ready():
            if bronze.exception() is not None:
                raise bronze.exception()
            if not bronze.isActive:
                raise RuntimeError("the bronze ingest stopped before its first write")
            time.sleep(poll_seconds)
        return [bronze, self.start_silver(CONTINUOUS, interval)]

    # -- outputs -----------------------------------------------------------------
    def bronze(self) -> DataFrame:
        return self.lake.read(S.RIDES_BRONZE_INC)

    def gold_by_date(self) -> DataFrame:
        return self.lake.read(S.GOLD_BY_DATE_INC)

    def gold_by_zone(self) -> DataFrame:
        return self.lake.read(S.GOLD_BY_ZONE)

    def rule_metrics_by_file(self) -> DataFrame:
        """Passed and failed lines per delivered file and rule, over every processed batch; withdrawn files are left out."""
        withdrawn = self.lake.read(WITHDRAWN_FILES)
        m = self.lake.read(S.RULE_METRICS_INC)
        m = m.join(withdrawn, relative_file("FileName", self.landing) == F.col("landing_file"), "left_anti")
        return m.groupBy("FileName", "rule").agg(
            F.sum("passed_rows").cast("bigint").alias("passed_rows"),
            F.sum("failed_rows").cast("bigint").alias("failed_rows"),
        )

    def backfill(self, silver: DataFrame, files: DataFrame) -> int:
        """Replace silver with a batch-computed version and continue after it.

        ``silver`` is, for example, ``deliveries.backfill_silver`` over every
        delivery in some files; ``files`` names them in column ``landing_file``,
        relative to the landing folder.  Later runs ingest every other file,
        whenever it landed, so they continue from this state.
        """
        rows = self.lake.write_snapshot(S.RIDES_SILVER_INC, silver.select(*S.SILVER_INC_STORED.fieldNames()))
        self.lake.overwrite(BACKFILLED_FILES, files.select("landing_file").distinct())
        self.refresh_gold()
        return rows

