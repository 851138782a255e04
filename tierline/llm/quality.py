"""Score documents for quality with gradient-boosted trees over counts taken from their text.

Training uses a bounded sample of labelled documents; scoring runs over every
document in Arrow batches, where each tree level is one numpy lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import utf8

#: Most labelled documents a model is fitted on.
SAMPLE_ROWS = 12_000
#: Characters that junk repeats; each one's share of the text is a statistic.
MARKS = "|!#$%&*.,-@/:<>{}\\_=+~"
_KINDS = 6 + len(MARKS)


def _byte_kinds() -> np.ndarray:
    """The kind of each byte: lower case, upper case, digit, blank, line end, one of MARKS, or other."""
    kinds = np.full(256, 5, dtype=np.uint8)
    for kind, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13))):
        kinds[list(chars)] = kind
    for i, mark in enumerate(MARKS):
        kinds[ord(mark)] = 6 + i
    return kinds


_KIND_OF = _byte_kinds()
STATISTICS = ["log_bytes", "word_bytes", "long_words", "distinct_words", "distinct_lines", "line_bytes"] + [f"share_{k}" for k in range(_KINDS)]


def statistics(text: bytes) -> np.ndarray:
    """Statistics of one UTF-8 text; all zero for an empty one."""
    out = np.zeros(len(STATISTICS), dtype=np.float32)
    if not text:
        return out
    words, lines = text.lower().split(), text.split(b"\n")
    n = len(text)
    out[0] = np.log(n)
    out[1] = n / (len(words) + 1)
    out[2] = len(max(words, key=len, default=b""))
    out[3] = len(set(words)) / (len(words) + 1)
    out[4] = len(set(lines)) / len(lines)
    out[5] = n / len(lines)
    kinds = np.zeros(_KINDS)
    for at in range(0, n, 1 << 24):
        kinds += np.bincount(_KIND_OF[np.frombuffer(text, np.uint8, min(n - at, 1 << 24), at)], minlength=_KINDS)
    out[6:] = kinds / n
    return out


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, flattened into arrays.

    ``feature`` and ``threshold`` have one row per tree and one column per inner
    node in heap order; ``leaf`` holds the leaves' values.  A row goes right where
    its statistic is above the threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        inner = self.feature.shape[1]
        depth = inner.bit_length()
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 10) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss, choosing splits from histograms of binned statistics.

    With no rows, or labels of one kind only, the model has no trees and returns
    the smoothed share of label 1.
    """
    y = np.asarray(y, dtype=float)
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(set(y.tolist())) < 2:
        return BoostedTrees(prior, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    margin = np.full(len(y), prior)
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve, None))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(n < least) | (n[:, -1:] - n < least)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better], cut[better] = gain[np.arange(width), at][better], at[better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = [edges[f][a] for a in at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node - first])
        g, h = (np.bincount(node - inner, w, leaves) for w in (slope, curve))
        leaf = rate * g / (h + 1)
        margin += leaf[node - inner]
        made.append((feature, threshold, leaf))
    return BoostedTrees(prior, *(np.stack(part) for part in zip(*made, strict=True)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit a model on at most ``sample_rows`` labelled documents, chosen by a hash of their key.

    Rows without a key or label are left out.  A key labelled twice counts once,
    with its lowest label, and so does a key that several documents share.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.min(label).alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(sample_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()).tolist() for t in batch.column("_text")]
            yield pa.record_batch([batch.column("_key"), batch.column("_label").cast(pa.int32()), pa.array(rows, pa.list_(pa.float32()))], ["key", "label", "x"])

    data = docs.select(F.col(key).alias("_key"), utf8(text).alias("_text")).join(F.broadcast(chosen), "_key").select("_key", "_label", "_text")
    measured = data.mapInArrow(measure, f"key {data.schema['_key'].dataType.simpleString()}, label int, x array<float>")
    rows = measured.groupBy("key").agg(F.min("label").alias("label"), F.min("x").alias("x")).toPandas()  # sample_rows at most
    x, y = np.array(rows["x"].tolist()).reshape(len(rows), len(STATISTICS)), rows["label"].to_numpy()
    order = np.lexsort([*x.T, y])  # the model doesn't depend on the order in which rows arrive
    return fit(x[order], y[order])


def score(docs: DataFrame, model: BoostedTrees, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` up).

    Every row is kept and every text is read whole.  Null and empty texts get the
    score of an empty text.  Columns of ``docs`` named ``score`` or ``predicted``
    are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted", "_text")]
    shape = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([statistics(t.as_py()) for t in batch.column("_text")])
                p = shared.value.probability(x)
                columns = [batch.column(i) for i in range(len(kept))]
                yield pa.record_batch([*columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))], [*kept, "score", "predicted"])

    return docs.select(*kept, utf8(text).alias("_text")).mapInArrow(apply, shape)


def accepted(docs: DataFrame, model: BoostedTrees, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns as they are."""
    shared, width = docs.sparkSession.sparkContext.broadcast(model), len(docs.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([statistics(t.as_py()) for t in batch.column(width)])
                yield batch.select(list(range(width))).filter(pa.array(shared.value.probability(x) >= threshold))

    return docs.select("*", utf8(text).alias("_utf8")).mapInArrow(keep, docs.schema)
