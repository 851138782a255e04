"""Near-duplicate embeddings, found with an inverted file of product-quantised vectors.

Vectors lie in the inverted list of their nearest centre.  What is left of them
after subtracting the centre is coded subspace by subspace.  A query visits every
list whose region comes within the linking distance, compares itself with the
codes there by table lookup, and computes exact cosines for those that remain.
Both steps discard only what geometry rules out, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import cells, components, lowest_reachable, saved

#: Vectors the index is fitted on, at most; its lists, subspaces, and codes per subspace.
SAMPLE_ROWS = 8192
LISTS, SUBSPACES, CODES = 64, 8, 64
#: Vectors of either side that meet in one task.
CELL = 2048


def _means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``k`` clusters."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = _squares(x, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``x`` and ``y``."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1), 0)


@dataclass
class Quantiser:
    """Centres of the inverted lists, and the codebook of each subspace."""

    centres: np.ndarray
    books: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray) -> Quantiser:
        """Fit to unit vectors, one per row."""
        centres = _means(x, LISTS)
        rest = x - centres[_squares(x, centres).argmin(axis=1)]
        parts = [p for p in np.array_split(np.arange(x.shape[1]), SUBSPACES) if len(p)]
        return cls(centres, [_means(rest[:, p], CODES) for p in parts], parts)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, subspace codes, and distance from what they stand for."""
        home = _squares(x, self.centres).argmin(axis=1)
        rest = x - self.centres[home]
        codes = np.stack([_squares(rest[:, p], b).argmin(axis=1) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        for s, (p, b) in enumerate(zip(self.parts, self.books, strict=True)):
            rest[:, p] -= b[codes[:, s]]
        return home, codes.astype(np.uint8), np.sqrt((rest**2).sum(axis=1))

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """For each vector and list: could a vector of that list lie within ``reach``?

        A list's region ends where another centre is nearer.  A vector beyond that
        border by more than ``reach``, for any other centre, is too far away.
        """
        square = _squares(x, self.centres)
        apart = np.sqrt(_squares(self.centres, self.centres))
        out = np.ones(square.shape, bool)
        for other in range(len(self.centres)):
            out &= square - square[:, [other]] <= 2 * apart[other] * reach + 1e-9
        return out

    def lookup(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each vector to what each row of codes in list ``home`` stands for."""
        rest, total = x - self.centres[home], np.zeros((len(x), len(codes)))
        for s, (p, b) in enumerate(zip(self.parts, self.books, strict=True)):
            total += _squares(rest[:, p], b)[:, codes[:, s]]
        return np.sqrt(total)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``threshold``.

    Args:
        vectors: Rows with a unique integer key; other columns are ignored.
        threshold: Least cosine of a link, above 0.

    Returns:
        ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the
        smallest key reachable through links) and ``kept`` (whether that is the
        vector itself).  Vectors that are null, empty or zero, or that hold null or
        non-finite components, and those without a label, link with nothing; nor do
        vectors of different lengths.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0)
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"), numbers.alias("vector"),
        F.when(F.coalesce(sound, F.lit(False)) & F.col(label).isNotNull() & F.col(key).isNotNull(), F.xxhash64(label, numbers)).alias("digest"),
        F.xxhash64(numbers, label).alias("digest2"),
    )
    # Copies of a vector are compared once, whatever their number
    same = rows.where("digest is not null").groupBy("digest", "digest2").agg(
        F.min("key").alias("rep"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
    )
    distinct = saved(same.withColumn("length", F.size("vector")), "vectors")
    width = distinct.agg(F.max("length")).first()[0]
    sample = distinct.orderBy(F.xxhash64("digest"), "rep").limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks()
    linked = spark.createDataFrame([], "rep long, n_links long, component_id long")
    if len(sample):
        index = spark.sparkContext.broadcast(Quantiser.fit(_unit(_matrix(sample, width))))
        linked = _links(distinct, index, width, threshold)
    named = distinct.select("digest", "digest2", "rep", "copies").join(linked, "rep", "left")
    group = F.coalesce("component_id", "rep", "key")
    return rows.select("key", "digest", "digest2").join(named, ["digest", "digest2"], "left").select(
        F.col("key").alias(key),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        group.alias("component_id"),
        F.coalesce(F.col("key") == group, F.lit(True)).alias("kept"),
    )


def _links(distinct: DataFrame, index, width: int, threshold: float) -> DataFrame:
    """Links to other distinct vectors, counted with their copies, and the component of each linked vector."""
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column("vector"), width))
                home, codes, error = index.value.encode(x)
                # Of two lists, the one with the lower number visits the other
                visits = [np.flatnonzero(p[h:]) + h for p, h in zip(index.value.probes(x, reach), home, strict=True)]
                kept = [batch.column(c) for c in ("label", "length", "rep", "copies", "vector")]
                made = [pa.array(home.astype(np.int32)), pa.array([c.tobytes() for c in codes]), pa.array(error), pa.array(visits, pa.list_(pa.int32()))]
                yield pa.record_batch([*kept, *made], ["label", "length", "rep", "copies", "vector", "home", "codes", "error", "visits"])

    kind = distinct.schema["label"].dataType.simpleString()
    fields = f"label {kind}, length int, rep long, copies long, vector array<double>, home int, codes binary, error double"
    coded = saved(distinct.select("label", "length", "rep", "copies", "vector").mapInArrow(encode, f"{fields}, visits array<int>"), "codes")
    members = coded.drop("visits").withColumn("list", F.col("home"))
    queries = coded.withColumn("list", F.explode("visits")).drop("visits")

    def compare(cell: pa.Table) -> pa.Table:
        rep, copies, side = (cell.column(c).to_numpy() for c in ("rep", "copies", "side"))
        order = np.argsort(rep, kind="stable")
        rep, copies, side, cell = rep[order], copies[order], side[order], cell.take(order)
        member, query = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        links, label = np.zeros(len(rep), np.int64), np.arange(len(rep))
        if len(member) and len(query):
            x = _unit(_matrix(cell.column("vector").combine_chunks(), width))
            home = cell.column("home").to_numpy()
            codes = np.frombuffer(b"".join(cell.column("codes").take(member).to_pylist()), np.uint8).reshape(len(member), -1)
            error = cell.column("error").to_numpy()[member]
            for at in range(0, len(query), 256):
                some = query[at : at + 256]
                close = index.value.lookup(x[some], int(home[member[0]]), codes) <= reach + error + 1e-6
                # In its own list, a pair counts once
                close &= (home[some] != home[member[0]])[:, None] | (rep[some][:, None] < rep[member])
                q, m = np.nonzero(close)
                for part in range(0, len(q), 100_000):
                    a, b = some[q[part : part + 100_000]], member[m[part : part + 100_000]]
                    near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
                    a, b = a[near], b[near]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    label = lowest_reachable(len(rep), a, b, label)
        return pa.table({"rep": rep, "n_links": links, "low": rep[label]}).filter(pa.array(links > 0))

    groups = cells(members, queries, ["label", "length", "list"], CELL).groupBy("label", "length", "list", "row", "col")
    found = saved(groups.applyInArrow(compare, "rep long, n_links long, low long"), "links")
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    return counts.join(components(found, "low", "rep").withColumnRenamed("node", "rep"), "rep", "left")
