"""Tables at chosen locations, their write history, and publishing them by name.

A :class:`Lake` is a storage root plus a catalog database.  It writes Parquet
tables (optionally partitioned), keeps a write history per table and
registers every table in the session catalog so later sessions query it by
``database.table``.

Write history doubles as the commit log:

* each committed write appends one history row (version, time, operation,
  rows written, and the micro-batch id when a stream wrote it);
* a replayed micro-batch whose id is already in the history is skipped, so
  restarts never write twice;
* upsert targets keep two snapshot slots and the history names the slot of
  the latest committed version; a new version is written into the other slot
  and becomes visible only when its history row is appended, so readers never
  see a partial snapshot and a failed write leaves the table as it was.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.plans.storage import has_data, make_dirs, modified_at, path_exists, write_new_file

OVERWRITE = "overwrite"
APPEND = "append"
UPSERT = "upsert"
REWRITE = "rewrite"

#: Where the changes to a snapshot lie in its folder; overwriting the snapshot removes them.
CHANGES = "/_changes/rows"
#: The largest share of a snapshot's rows that may wait beside it.
WAITING = 0.1
#: A write by many partition values is spread over all cores, however small it is, since each value takes a file of its own.
#: Its tasks sort the rows that they read or fetch, so they get small shares, which a larger table doesn't make any larger.
SPREAD = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}
#: Partition values that a task writes side by side, each to its own file; only a task with more of them sorts its rows.
OPEN_FILES = 8

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("num_output_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A dataset's name, declared schema, layout and comments.

    ``schema`` may be ``None`` for tables whose schema comes from the query.
    Column comments travel in the schema's field metadata.  An upsert target
    names its ``keys``.  ``block_rows`` bounds the rows of a Parquet row group, the
    smallest part of a file that a filter can skip.
    """

    name: str
    schema: T.StructType | None = None
    partition_by: tuple[str, ...] = ()
    comment: str | None = None
    spread_rows: bool = False
    published: bool = True
    keys: tuple[str, ...] = ()
    block_rows: int | None = None


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """Tables under ``root``, published in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._log: dict[str, list] = {}
        self._published: dict[str, str] = {}
        self._snapshots: dict[str, tuple[int, DataFrame]] = {}
        # Spark lists a table's many folders in one task each, unless told otherwise; most hold a single file.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * spark.sparkContext.defaultParallelism)

    # -- locations -----------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def history_location(self) -> str:
        return f"{self.root}/_history"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    # -- history -------------------------------------------------------------
    # Each table's history lives in its own folder; the lake keeps the entries
    # it has read or written in memory, so checking a batch id or finding the
    # current version needs no Spark job.  One process writes a given table.
    def _history_path(self, name: str) -> str:
        return f"{self.history_location}/table_name={name}"

    def _version_path(self, name: str, version: int) -> str:
        return f"{self._history_path(name)}/{version:020d}.json"

    def history(self, name: str | None = None) -> DataFrame:
        """Write history, newest first; one row per committed write."""
        path = self.history_location if name is None else self._history_path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        if name is None:
            hist = self.spark.read.schema(HISTORY_SCHEMA).json(path)
        else:
            stored = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "table_name"])
            hist = self.spark.read.schema(stored).json(path).withColumn("table_name", F.lit(name))
        return hist.select(*HISTORY_SCHEMA.fieldNames()).orderBy(F.col("table_name"), F.col("version").desc())

    def _entries(self, name: str) -> list:
        """Committed writes of ``name`` as (version, batch_id, path, operation, num_output_rows) rows, oldest first.

        Read again only if another process has committed the next version.
        """
        known = self._log.get(name, [])
        following = int(known[-1]["version"]) + 1 if known else 0
        if path_exists(self.spark, self._version_path(name, following)):
            rows = self.history(name).select("version", "batch_id", "path", "operation", "num_output_rows").collect()
            self._log[name] = known = sorted(rows, key=lambda r: r["version"])
        return known

    def latest(self, name: str):
        """The newest history row of ``name``, or ``None``."""
        entries = self._entries(name)
        return entries[-1] if entries else None

    def committed(self, name: str, batch_id: int) -> bool:
        """Whether a write of micro-batch ``batch_id`` to ``name`` is already committed."""
        return any(e["batch_id"] == batch_id for e in self._entries(name))

    def record(
        self,
        name: str,
        operation: str,
        rows: int,
        batch_id: int | None = None,
        path: str | None = None,
    ) -> int:
        """Append one history row for a committed write; returns its version."""
        last = self.latest(name)
        version = 0 if last is None else int(last["version"]) + 1
        path = path or self.location(name)
        entry = {
            "version": version,
            "written_at": datetime.now(timezone.utc).isoformat(),
            "operation": operation,
            "num_output_rows": int(rows),
            "batch_id": batch_id,
            "path": path,
        }
        # One small file per version, created only if absent: two writers of
        # the same version cannot both commit.
        write_new_file(self.spark, self._version_path(name, version), json.dumps(entry) + "\n")
        self._log[name] = self._log.get(name, []) + [
            Row(version=version, batch_id=batch_id, path=path, operation=operation, num_output_rows=int(rows))
        ]
        return version

    # -- writes --------------------------------------------------------------
    def _write(self, spec: TableSpec, df: DataFrame, path: str, mode: str) -> int:
        obs = Observation(f"rows_{spec.name}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if spec.partition_by:
            # Many partition values: group rows by value, and let adaptive execution
            # split hot values and merge small ones, for about one file per value.
            # Few values (spread_rows): each task writes its own rows, unshuffled and unsorted.
            if not spec.spread_rows:
                counted = counted.hint("rebalance", *spec.partition_by)
            writer = counted.write.mode(mode).partitionBy(*spec.partition_by)
        else:
            writer = counted.write.mode(mode)
        # An overwrite replaces the whole table, whatever the session's
        # partition overwrite mode says.
        writer = writer.option("partitionOverwriteMode", "static")
        if spec.block_rows:
            writer = writer.option("parquet.block.row.count.limit", spec.block_rows)
        conf = df.sparkSession.conf
        wanted = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES} if spec.spread_rows else SPREAD if spec.partition_by else {}
        before = {name: conf.get(name) for name in wanted}
        for name, value in wanted.items():
            conf.set(name, value)
        try:
            writer.parquet(path)
        finally:
            for name, value in before.items():
                conf.set(name, value)
        try:
            return int(obs.get["rows"])
        except Exception:
            # Adaptive execution may replace a provably empty input with an
            # empty relation, and then no metrics are observed.
            return df.count()

    def overwrite(self, spec: TableSpec, df: DataFrame, batch_id: int | None = None) -> int:
        """Replace the table's contents with ``df``; returns rows written.

        The new contents go to the table's free slot, so a failed write leaves the
        old ones as they were.
        """
        return self._replace(spec, df, OVERWRITE, batch_id)

    def append(self, spec: TableSpec, df: DataFrame, batch_id: int | None = None) -> int:
        """Add ``df``'s rows to the table; returns rows written.

        With a ``batch_id`` the append is idempotent.  A batch already in the
        history is skipped.  Before writing, a small marker notes that the
        batch started; a replayed batch that finds its marker looks for its
        rows (column ``LoadBatch`` must carry the batch id) and writes only those
        that the earlier attempt left out.  New batches never scan the table.
        """
        path, done = self.current_path(spec) or self.location(spec.name), 0
        if batch_id is not None:
            if self.committed(spec.name, batch_id):
                return 0
            marker = self._marker(spec, batch_id)
            if not path_exists(self.spark, marker):
                write_new_file(self.spark, marker, "")
            elif path_exists(self.spark, path):
                stored = self.spark.read.schema(df.schema).parquet(path).where(F.col("LoadBatch") == batch_id)
                done = stored.count()
                if done:
                    # The load time differs between attempts and doesn't identify a row.
                    same = [c for c in df.columns if c != "CreatedOn"]
                    maps = [f.name for f in df.schema if isinstance(f.dataType, T.MapType)]  # maps can't be compared, their entries can
                    listed = {c: F.array_sort(F.map_entries(c)) for c in maps}
                    missing = df.select(*same).withColumns(listed).exceptAll(stored.select(*same).withColumns(listed))
                    missing = missing.withColumns({c: F.map_from_entries(c) for c in maps} | {"CreatedOn": F.current_timestamp()})
                    df = missing.select(*df.columns)
        rows = done + self._write(spec, df, path, "append")
        version = self.record(spec.name, APPEND, rows, batch_id, path)
        if self._published.get(self.qualified(spec.name)) == path and self.spark.catalog.tableExists(self.qualified(spec.name)):
            self._note_version(spec, version)
        else:
            self.publish(spec, path, df.schema)
        return rows

    def _note_version(self, spec: TableSpec, version: int) -> None:
        """Note the latest append in the catalog, so that readers by name look for its files.

        The table's files are listed when someone reads it, not after every append: many
        small appends would otherwise take longer the more files there are.  A session
        that holds the table's rows in memory (``CACHE TABLE``) has to refresh it itself.
        """
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET TBLPROPERTIES ('latest_version' = '{version}')")

    def _marker(self, spec: TableSpec, batch_id: int) -> str:
        return f"{self.root}/_started/{spec.name}/{batch_id}"

    def _other_folder(self, spec: TableSpec) -> str:
        """The folder of an append-only table that it doesn't use at present."""
        first = self.location(spec.name)
        return first if self.current_path(spec) != first else f"{first}-rewritten"

    def rewrite(self, spec: TableSpec, df: DataFrame) -> int:
        """Put ``df`` in the place of an append-only table's files; returns rows written.

        ``df`` holds the table's rows, or what is to remain of them, with their
        ``LoadBatch``, so queries that follow the table take none of them for a new row
        and still get those that they have not seen.  The new files go to a folder of
        their own and count once they are complete: an interrupted rewrite changes
        nothing.  The replaced files are emptied afterwards (see :meth:`clear_replaced`).
        No append may run meanwhile.
        """
        path = self._other_folder(spec)
        rows = self._write(spec, df, path, "overwrite")
        self.record(spec.name, REWRITE, rows, path=path)
        self.publish(spec, path, spec.schema)
        self.clear_replaced(spec)
        return rows

    def clear_replaced(self, spec: TableSpec) -> None:
        """Overwrite what a rewrite has replaced with an empty table, so that no file keeps its rows."""
        replaced = self._other_folder(spec)
        if path_exists(self.spark, replaced):
            self.spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(replaced)

    def write_snapshot(self, spec: TableSpec, df: DataFrame, batch_id: int | None = None) -> int:
        """Write a new full version of an upsert target into its free slot and commit it.

        ``df`` may read the current version: the new one goes to the other slot.
        """
        return self._replace(spec, df, UPSERT, batch_id)

    def takes_changes(self, spec: TableSpec, changes: DataFrame) -> bool:
        """Whether ``changes`` are few enough to wait beside the table's snapshot with those that wait already."""
        snapshot = [e for e in self._entries(spec.name) if not e["path"].endswith(CHANGES)]
        if not snapshot:
            return False
        room = WAITING * snapshot[-1]["num_output_rows"] - sum(e["num_output_rows"] for e in self._waiting(spec))
        return room >= 1 and changes.count() <= room

    def _waiting(self, spec: TableSpec) -> list:
        """The committed changes since the latest snapshot."""
        entries = self._entries(spec.name)
        last = max((i for i, e in enumerate(entries) if not e["path"].endswith(CHANGES)), default=-1)
        return entries[last + 1 :]

    def write_changes(self, spec: TableSpec, changed: DataFrame, batch_id: int) -> int:
        """Store the new rows of some keys of an upsert target, whose snapshot stays as it is; returns rows written.

        A repeated batch may store its rows twice; readers take one of each key.
        """
        if self.committed(spec.name, batch_id):
            return 0
        path = self.current_path(spec) + CHANGES
        rows = self._write(TableSpec(spec.name), changed.withColumn("LoadBatch", F.lit(batch_id).cast("bigint")), path, "append")
        self.record(spec.name, UPSERT, rows, batch_id, path)
        self._publish_merged(spec)
        return rows

    def _publish_merged(self, spec: TableSpec) -> None:
        """Register the snapshot with its waiting changes as a view, once for each snapshot.

        The view takes the committed changes from the table's history, so later ones need no new view.
        """
        if not self.database or not spec.published:
            return
        name, path, snapshot = self.qualified(spec.name), self.current_path(spec), self._snapshot_entry(spec)["version"]
        if self._published.get(name) == f"{path}{CHANGES}-{snapshot}" and self.spark.catalog.tableExists(name):
            return
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema)
        keys = ", ".join(f"`{k}`" for k in spec.keys)
        same = " AND ".join(f"changed.new.`{k}` <=> stored.`{k}`" for k in spec.keys)
        self._unpublish(name)
        self.publish_view(
            spec.name,
            f"""
            WITH committed AS (
              SELECT batch_id FROM json.`{self._history_path(spec.name)}` WHERE version > {snapshot} AND path = {_quote(path + CHANGES)}
            ), changed AS (
              SELECT max_by(struct({columns}), LoadBatch) AS new FROM parquet.`{path}{CHANGES}`
              WHERE LoadBatch IN (SELECT batch_id FROM committed) GROUP BY {keys}
            )
            SELECT {columns} FROM parquet.`{path}` AS stored WHERE NOT EXISTS (SELECT 1 FROM changed WHERE {same})
            UNION ALL SELECT new.* FROM changed""",
            spec.comment,
        )
        self._published[name] = f"{path}{CHANGES}-{snapshot}"

    def _snapshot_entry(self, spec: TableSpec):
        """The history row of the latest snapshot, or ``None``."""
        return next((e for e in reversed(self._entries(spec.name)) if not e["path"].endswith(CHANGES)), None)

    def _snapshot(self, spec: TableSpec) -> DataFrame:
        """The rows of an upsert target's latest snapshot; its many folders are listed once."""
        entry = self._snapshot_entry(spec)
        known = self._snapshots.get(spec.name)
        if known is None or known[0] != entry["version"]:
            known = entry["version"], self.spark.read.schema(spec.schema).parquet(entry["path"])
            self._snapshots[spec.name] = known
        return known[1].toDF(*known[1].columns).select(*spec.schema.fieldNames())  # columns of its own, so it can be joined with an earlier read

    def _merged(self, spec: TableSpec) -> DataFrame:
        """The snapshot with its waiting changes: the latest stored row of every key."""
        stored = T.StructType([*spec.schema.fields, T.StructField("LoadBatch", T.LongType())])
        changes = self.spark.read.schema(stored).parquet(self.current_path(spec) + CHANGES)
        committed = changes.where(F.col("LoadBatch").isin([e["batch_id"] for e in self._waiting(spec)]))
        new = committed.groupBy(*spec.keys).agg(F.max_by(F.struct(*spec.schema.fieldNames()), "LoadBatch").alias("new")).select("new.*")
        snapshot, changed = self._snapshot(spec), new.select(*[F.col(k).alias(f"_{k}") for k in spec.keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.keys]
        return snapshot.join(changed, same, "left_anti").unionByName(new)

    def _replace(self, spec: TableSpec, df: DataFrame, operation: str, batch_id: int | None) -> int:
        if batch_id is not None and self.committed(spec.name, batch_id):
            return 0
        current = self.current_path(spec)
        slot = "slot=b" if current and current.endswith("slot=a") else "slot=a"
        path = f"{self.location(spec.name)}/{slot}"
        rows = self._write(spec, df, path, "overwrite")
        self.record(spec.name, operation, rows, batch_id, path)
        self.publish(spec, path, df.schema)
        return rows

    # -- reads ---------------------------------------------------------------
    def current_path(self, spec: TableSpec) -> str | None:
        """The folder of the table's files; changes that wait beside a snapshot lie in it."""
        last = self.latest(spec.name)
        return None if last is None else last["path"].removesuffix(CHANGES)

    def read(self, spec: TableSpec, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed contents, columns in declared order.

        Reads with the declared schema (plus any extra stored columns) so
        partition columns keep their types and place; an unwritten table
        reads as empty.  A committed version whose files are gone is an error.
        """
        schema = schema or spec.schema
        path = self.current_path(spec)
        if path is not None and not has_data(self.spark, path):
            raise FileNotFoundError(f"the committed files of table {spec.name} are missing or incomplete: {path}")
        if path is None:
            if schema is None:
                raise ValueError(f"table {spec.name} has not been written")
            return self.spark.createDataFrame([], schema)
        if self._waiting(spec):
            return self._merged(spec).select(*schema.fieldNames())
        if spec.keys and schema == spec.schema:
            return self._snapshot(spec)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df.select(*schema.fieldNames()) if schema is not None else df

    def stream(self, spec: TableSpec) -> DataFrame:
        """The rows appended to a table, as a stream: each one reaches a query once.

        Only a table that grows by appends can be followed.  One that is replaced
        as a whole has no new rows to tell from old ones, and is refused.
        """
        operations = {e["operation"] for e in self._entries(spec.name)}
        if operations & {OVERWRITE, UPSERT}:
            raise ValueError(f"table {spec.name} is replaced by every write, so it cannot feed an incremental table")
        if REWRITE in operations:
            raise ValueError(f"the files of table {spec.name} were rewritten, so only its history can be followed")
        make_dirs(self.spark, self.location(spec.name))
        # By default, files a week older than the newest one seen are never read.
        reader = self.spark.readStream.schema(spec.schema).option("maxFileAge", "36500d")
        return reader.parquet(self.location(spec.name))

    def stream_history(self, name: str) -> DataFrame:
        """The table's committed writes as a stream: one row for each, with its history file's ``path``."""
        make_dirs(self.spark, self._history_path(name))
        reader = self.spark.readStream.format("binaryFile").option("maxFileAge", "36500d").option("pathGlobFilter", "*.json")
        return reader.schema("path string, modificationTime timestamp, length bigint, content binary").load(self._history_path(name)).select("path")

    def appended(self, spec: TableSpec, versions: Sequence[int]) -> DataFrame | None:
        """The rows that the given appends brought, as the table holds them now; ``None`` if none of them is an append.

        Files older than the first of these appends are left out when the folder is listed.
        """
        batches = [e["batch_id"] for e in self._entries(spec.name) if e["version"] in set(versions) and e["operation"] == APPEND]
        if not batches:
            return None
        began = min(modified_at(self.spark, self._marker(spec, b)) for b in batches)
        recent = F.col("_metadata.file_modification_time") >= F.lit(began - timedelta(minutes=1))
        return self.read(spec).where(recent & F.col("LoadBatch").isin(batches))

    # -- catalog -------------------------------------------------------------
    def publish(self, spec: TableSpec, path: str, schema: T.StructType | None = None) -> None:
        """Register the table at ``path`` under ``database.name`` with its comments.

        Partitions are not copied into the catalog: queries by name discover
        them from the folders, so an overwrite that adds or removes partition
        values needs no catalog update.  Registering again is needed only when
        the table moves (a new snapshot slot).
        """
        if not self.database or not spec.published:
            return
        name = self.qualified(spec.name)
        if self._published.get(name) == path and self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)  # else readers by name look for replaced files
            return
        spark = self.spark
        schema = schema or spark.read.parquet(path).schema
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        declared = {f.name: f for f in (spec.schema.fields if spec.schema else [])}
        cols = []
        for f in schema.fields:
            meta = declared.get(f.name, f).metadata or {}
            comment = f" COMMENT {_quote(meta['comment'])}" if meta.get("comment") else ""
            cols.append(f"`{f.name}` {f.dataType.simpleString()}{comment}")
        parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        comment = f" COMMENT {_quote(spec.comment)}" if spec.comment else ""
        managed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        try:
            self._unpublish(name)
            spark.sql(
                f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet{parts}{comment} LOCATION {_quote(path)}"
            )
        finally:
            spark.conf.set("spark.sql.hive.manageFilesourcePartitions", managed)
        self._published[name] = path

    def _unpublish(self, name: str) -> None:
        """Take a table's or view's name out of the catalog; its files stay."""
        self._published.pop(name, None)
        if self.spark.catalog.tableExists(name):
            kind = "VIEW" if self.spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {name}")

    def publish_view(self, name: str, sql: str, comment: str | None = None) -> None:
        """Register an unstored view ``database.name`` defined by ``sql``."""
        if not self.database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        c = f" COMMENT {_quote(comment)}" if comment else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)}{c} AS {sql}")

    def table(self, name: str) -> DataFrame:
        """A published table or view, looked up by name."""
        return self.spark.table(self.qualified(name))


def partition_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of a partition column, the value as decimal text (NULL for the NULL partition)."""
    return df.groupBy(F.col(column).cast("string").alias("partition_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
