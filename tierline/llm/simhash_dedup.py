"""Near-duplicate documents: SimHash fingerprints that differ in few bits, found with BK-trees.

Fingerprints within ``radius`` bits agree in at least one of ``radius + 1``
stretches of bits.  Each stretch's value is a shard, and each shard has its own
BK-trees, whose children are keyed by their Hamming distance to the parent.  A
search follows only the edges that can lead to a fingerprint within the radius.
Trees travel to the queries of their shard, since all of them together grow with
the corpus; the trees and queries that meet in a task are of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import cells, components, lowest_reachable, saved, utf8

#: Fingerprints in a tree, and queries that meet it in one task.
TREE_SIZE = 4096


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    A-Z are lowered and words cut at ASCII white space.  Shingles of ``words``
    words, repeats included, are hashed by XXH64 with seed 42 (a shorter text is
    one shingle).  A bit is 1 if it is set in over half the hashes.  0 for no words.
    """
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


class BKTree:
    """A BK-tree over distinct 64-bit fingerprints, built and searched a level at a time."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.child = np.full((len(prints), 65), -1, dtype=np.int32)
        node, waiting = np.zeros(len(prints), np.int64), np.arange(1, len(prints))
        slots = self.child.reshape(-1)
        while len(waiting):
            edge = node[waiting] * 65 + np.bitwise_count(prints[waiting] ^ prints[node[waiting]])
            _, first = np.unique(edge, return_index=True)  # the first to reach an edge becomes its child
            slots[edge[first]] = waiting[first]
            node[waiting] = slots[edge]
            waiting = np.delete(waiting, first)

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, fingerprint), by position, that differ in at most ``radius`` bits."""
        reach = np.arange(-radius, radius + 1)
        for at in range(0, len(queries), 512):
            query = np.arange(at, min(at + 512, len(queries)))
            node = np.zeros(len(query), np.int64)
            while len(query):
                distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
                hit = distance <= radius
                yield query[hit], node[hit]
                edges = distance[:, None] + reach
                child = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None], edges.clip(0, 64)], -1)
                row, column = np.nonzero(child >= 0)
                query, node = query[row], child[row, column].astype(np.int64)


def _links(radius: int):
    """Links between one tree's fingerprints and its queries, as few as hold each connected set together."""

    def link(cell: pa.Table) -> pa.Table:
        ids, side = cell.column("rep").to_numpy(), cell.column("side").to_numpy()
        prints = cell.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(ids, kind="stable")  # the smallest item of a set is then its smallest id
        ids, side, prints = ids[order], side[order], prints[order]
        tree, query = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        label = np.arange(len(ids))
        if len(tree) and len(query):
            for q, t in BKTree(prints[tree]).within(prints[query], radius):
                label = lowest_reachable(len(ids), query[q], tree[t], label)
        return pa.table({"low": ids[label], "high": ids}).filter(pa.array(ids[label] != ids))

    return link


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Args:
        docs: Documents with a unique integer key; other columns are ignored.
        words: Words in a shingle.
        radius: Most bits in which linked fingerprints differ.

    Returns:
        ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
        key reachable through links.  Null, empty and blank texts have fingerprint
        zero and are linked like others.  Rows with a null key keep their
        fingerprint but link nothing.  An empty table gives an empty result.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("key"), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"))
    signed = saved(rows.mapInArrow(sign, "key long, fingerprint long"), "fingerprints")
    groups = signed.groupBy("fingerprint").agg(F.min("key").alias("rep"))

    bounds = [64 * i // (radius + 1) for i in range(radius + 2)]
    stretches = [
        F.struct(F.lit(i).alias("stretch"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start).alias("value"))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False))
    ]
    sharded = groups.where("rep is not null").select("fingerprint", "rep", F.inline(F.array(*stretches)))
    shared = sharded.join(sharded.groupBy("stretch", "value").count().where("count > 1").drop("count"), ["stretch", "value"])
    met = cells(shared, shared, ["stretch", "value"], TREE_SIZE).groupBy("stretch", "value", "row", "col")
    found = components(met.applyInArrow(_links(radius), "low long, high long"), "low", "high")

    named = groups.join(found, F.col("rep") == F.col("node"), "left").select("fingerprint", F.coalesce("component_id", "rep").alias("component_id"))
    return signed.join(named, "fingerprint").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
