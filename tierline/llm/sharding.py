"""Deal documents into contiguous shards whose largest size is as small as possible.

Equal texts stay together.  The atomic groups are ranges of the text's hash, in
hash order, so their number is fixed however many documents there are; the
planner sees only their total sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Atomic groups.  Each holds about 1/262,144 of all texts, plus every copy of them.
GROUPS = 1 << 18
#: Parts of a shard that are numbered side by side.
LANES = 4096


def smallest_capacity(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """The least capacity with which ``sizes``, in order, fit into ``shards`` runs, and the cuts.

    Binary search over capacities.  Each is checked greedily: fill a run until
    the next group does not fit, then start another.  ``cuts[i]`` is the first
    group after run ``i``.  Without groups the capacity is 0.
    """
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    total = int(ends[-1]) if len(ends) else 0

    def fill(capacity: int) -> np.ndarray:
        cuts, done = np.full(shards, len(ends)), 0
        for i in range(shards):
            cuts[i] = np.searchsorted(ends, done + capacity, side="right")
            if cuts[i] == len(ends):
                break
            done = int(ends[cuts[i] - 1]) if cuts[i] else 0
        return cuts

    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low, fill(low)


def oversized(sizes: np.ndarray, shards: int) -> list[int]:
    """Groups larger than an equal share of what is left: each gets a shard of its own.

    They set the largest shard whatever the order, and out of the way they leave
    the other shards equal.
    """
    left, alone = int(sizes.sum()), []
    for i in np.argsort(-sizes, kind="stable")[: shards - 1]:
        if sizes[i] * (shards - len(alone)) <= left:
            break
        alone.append(int(i))
        left -= int(sizes[i])
    return alone


def shard_by_size(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", overhead: int = 8) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` in it, with near-equal bytes per shard.

    Args:
        docs: Any rows with a text column; extra columns are ignored.
        shards: Number of shards.  Some stay empty if there are fewer distinct texts.
        overhead: Bytes a row takes beside its text.

    Returns:
        ``key``, ``size`` (UTF-8 bytes plus ``overhead``; a null text has none),
        ``text_crc32``, ``shard`` and ``slot``, which runs from 0 without gaps in
        each shard.  Null and empty texts count as equal.  Repeated rows each get
        a slot.  An empty table gives an empty result.
    """
    data = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(data) + overhead).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(data), 64 - GROUPS.bit_length() + 1).cast("int").alias("_group"),
    )
    totals = rows.groupBy("_group").agg(F.sum("size").alias("size")).orderBy("_group").toPandas()  # GROUPS rows at most
    groups, sizes = totals["_group"].to_numpy(), totals["size"].to_numpy()
    alone = oversized(sizes, shards)
    groups, own = np.delete(groups, alone), groups[alone]
    _, cuts = smallest_capacity(np.delete(sizes, alone), shards - len(own))
    firsts = [int(groups[c]) if c < len(groups) else GROUPS for c in cuts[:-1]]
    shard = sum((F.when(F.col("_group") >= f, 1).otherwise(0) for f in firsts), F.lit(0))
    for i, group in enumerate(own):
        shard = F.when(F.col("_group") == int(group), shards - 1 - i).otherwise(shard)
    return numbered(rows.withColumn("shard", shard.cast("int")).drop("_group"), key)


def numbered(dealt: DataFrame, key: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a fixed order.

    A shard is cut into lanes by a hash of its rows.  Lanes are numbered at the
    same time and then shifted by the rows in the lanes before them.
    """
    lanes = dealt.withColumn("_lane", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(LANES)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.groupBy("shard", "_lane").count().select("shard", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_lane").orderBy(key, "text_crc32")
    return (
        lanes.withColumn("_n", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_lane"])
        .withColumn("slot", (F.col("_start") + F.col("_n")).cast("long"))
        .select(key, "size", "text_crc32", "shard", "slot")
    )
