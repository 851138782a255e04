"""What several operators share: scratch tables, bounded comparison cells and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.storage import default_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for this call under the cluster's shared checkpoint folder."""
    return f"{default_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Work behind it is not repeated, and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")).cast("binary")


def cells(members: DataFrame, queries: DataFrame, key: list[str], size: int) -> DataFrame:
    """Deal members and queries that share a key into cells of about ``size`` rows of each side.

    Every query meets every member of its key in exactly one cell, however many
    rows the key has, so no task holds more than one cell.  Both inputs have the
    same columns; the result adds ``side`` (0 member, 1 query), ``row`` and
    ``col``, and is to be grouped by ``key``, ``row`` and ``col``.  Keys without a
    partner on the other side are left out.
    """
    counts = (
        members.select(*key, F.lit(1).alias("_m"), F.lit(0).alias("_q"))
        .unionByName(queries.select(*key, F.lit(0).alias("_m"), F.lit(1).alias("_q")))
        .groupBy(*key)
        .agg(F.sum("_m").alias("_m"), F.sum("_q").alias("_q"))
        .where("_m > 0 and _q > 0 and _m + _q > 2")
        .select(*key, F.ceil(F.col("_m") / size).cast("int").alias("_rows"), F.ceil(F.col("_q") / size).cast("int").alias("_cols"))
    )
    both = members.withColumn("side", F.lit(0)).unionByName(queries.withColumn("side", F.lit(1)))
    spread = both.join(counts, key).withColumn("_at", F.xxhash64(*[c for c in members.columns if c not in key]))
    own = F.when(F.col("side") == 0, F.col("_rows")).otherwise(F.col("_cols"))
    other = F.when(F.col("side") == 0, F.col("_cols")).otherwise(F.col("_rows"))
    return (
        spread.withColumn("_own", F.pmod("_at", own).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), other - 1)))
        .withColumn("row", F.when(F.col("side") == 0, F.col("_own")).otherwise(F.col("_other")))
        .withColumn("col", F.when(F.col("side") == 0, F.col("_other")).otherwise(F.col("_own")))
        .drop("_own", "_other", "_rows", "_cols", "_at")
    )


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For items 0..n-1 linked by the pairs (a, b): the smallest item each one reaches."""
    label = np.arange(n) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all() and (label[a] == label[b]).all():
            return label


def components(links: DataFrame, low: str, high: str) -> DataFrame:
    """Connected components of ``links``: ``node`` and ``component_id``, the smallest node reachable.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  Each
    step is an aggregation with a map-side part, and long chains halve each time.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def star(e: DataFrame, larger: bool) -> DataFrame:
        """Tie each node's larger (or smaller) neighbours to the smallest node it sees."""
        pairs = both_ways(e) if larger else e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        tied = pairs.join(lowest, "u")
        if larger:
            return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = saved(
        links.select(F.greatest(low, high).cast("long").alias("u"), F.least(low, high).cast("long").alias("v")).where("u <> v").distinct(), "links"
    )
    now = state(edges)
    while now[0]:
        edges = saved(star(star(edges, larger=True), larger=False), "links")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component_id"))


def by_size(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with up to ``size`` bytes in a text column, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(first, last - first)
        first = last
