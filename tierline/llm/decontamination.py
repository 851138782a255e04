"""Find benchmark passages in training documents.

A document is compared with each benchmark item through windows of the item's
own length.  Windows get SimHash fingerprints of their 5-word shingles.  Items
whose fingerprints may lie within the radius are looked up block by block: eight
bytes that differ in at most 23 bits have one byte that differs in at most two.
Candidates are then verified by the exact similarity of their weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
WORDS = 5
#: Bits in which the fingerprints of similar passages may differ, and the bits that one of their bytes then differs in at most.
RADIUS, BYTE_RADIUS = 23, 2
#: Items, and characters of their text, that are sent to the workers at a time.
ITEMS, ITEM_CHARS = 16384, 8_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def _word_hashes(words: list[str]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def _shingle_hashes(words: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """A well-mixed hash of every run of WORDS word hashes, or of those that start ``at`` some places."""
    at = np.arange(len(words) - WORDS + 1) if at is None else at
    total = np.zeros(len(at), np.uint64)
    for i, factor in enumerate(_FACTORS):
        word = words[at + i]
        total += (word ^ (word >> np.uint64(29))) * factor
    total = (total ^ (total >> np.uint64(32))) * _FACTORS[0]
    return total ^ (total >> np.uint64(29))


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash fingerprints of the windows of ``size`` shingles at ``starts``; a running count of each bit serves them all."""
    marks = np.zeros(len(starts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        ones = np.concatenate([[0], np.cumsum(shingles >> bit & np.uint64(1), dtype=np.int64)])
        marks |= (2 * (ones[starts + size] - ones[starts]) > size).astype(np.uint64) << bit
    return marks


def _shingles(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(WORDS)), strict=False)


def similarity(a: list[str], b: list[str]) -> float:
    """Weighted Jaccard similarity of two passages' shingles, each weighted by how often it occurs."""
    one, two = Counter(_shingles(a)), Counter(_shingles(b))
    return sum((one & two).values()) / max(1, sum((one | two).values()))


def similarities(words: list[str], starts: np.ndarray, size: int, item: list[str]) -> np.ndarray:
    """The :func:`similarity` of the item and each window of ``size`` shingles at ``starts``, in one pass over the words.

    A shingle that the item holds n times counts in those windows that hold it, but not n copies of it before.
    """
    wanted, copies = Counter(_shingles(item)), defaultdict(list)
    changes = [0] * (len(words) + 1)
    for place, shingle in enumerate(_shingles(words)):
        if shingle in wanted:
            before, n = copies[shingle], wanted[shingle]
            changes[max(place - size + 1, before[-n] + 1 if len(before) >= n else 0)] += 1
            changes[place + 1] -= 1
            before.append(place)
    shared = np.cumsum(changes)[starts]
    return shared / (size + len(item) - WORDS + 1 - shared)


class Items:
    """Benchmark items, indexed for lookup by fingerprint."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, short_inside: bool = False):
        self.threshold, self.short_inside = threshold, short_inside
        cut = [(i, WORD.findall(text.lower())) for i, text in items]
        self.short = defaultdict(list)  # they have no shingle of full length, and match only exactly the same words
        for i, words in cut:
            if 0 < len(words) < WORDS:
                self.short[tuple(words)].append(i)
        self.short_sizes = sorted({len(words) for words in self.short})
        self.items = [(i, words) for i, words in cut if len(words) >= WORDS]
        self.hash_of = {w: int(h) for _, words in self.items for w, h in zip(words, _word_hashes(words), strict=True)}
        shingles = [_shingle_hashes(_word_hashes(words)) for _, words in self.items]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        sizes = np.repeat(self.sizes, [len(s) for s in shingles])
        pairs = sorted(set(zip(np.concatenate([np.zeros(0, np.uint64), *shingles]).tolist(), sizes.tolist(), strict=True)))
        self.shingles, self.shingle_sizes = np.array([h for h, _ in pairs], np.uint64), np.array([n for _, n in pairs], np.int64)
        self.prints = np.array([_fingerprints(s, np.zeros(1, np.int64), len(s))[0] for s in shingles], np.uint64)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= BYTE_RADIUS
        self.blocks = [near[:, byte] for byte in self.prints.view(np.uint8).reshape(-1, 8).T]  # [byte of a window, item]

    def matches(self, text: str) -> Iterator[tuple[int, float, int, int]]:
        """Each item found in the text: its id, similarity, and the first and last word of the most similar window."""
        words = WORD.findall(text.lower())
        for size in self.short_sizes:
            if size == len(words) or (self.short_inside and size < len(words)):
                places: dict[tuple, int] = {}
                for start, passage in enumerate(zip(*(words[k:] for k in range(size)), strict=False)):
                    if passage in self.short:
                        places.setdefault(passage, start)
                for passage, start in places.items():
                    for i in self.short[passage]:
                        yield i, 1.0, start, start + size - 1
        known = np.fromiter(map(self.hash_of.get, words, repeat(0)), np.uint64, len(words))
        full = len(words) - WORDS + 1
        if full < 1 or not len(self.shingles):
            return
        strange = np.cumsum(np.concatenate([[0], known == 0]), dtype=np.int64)
        at = np.flatnonzero(strange[WORDS:] == strange[:-WORDS])  # shingles made of benchmark words only
        hashes = _shingle_hashes(known, at)
        first, last = (np.searchsorted(self.shingles, hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(last > first)
        if not len(hit):
            return
        owners = [self.shingle_sizes[a:b] for a, b in zip(first[hit], last[hit], strict=True)]
        hits, owned = np.repeat(at[hit], [len(o) for o in owners]), np.concatenate(owners)
        best: dict[int, tuple] = {}
        for size in np.unique(owned):
            # A window reaches the threshold only if enough of its shingles belong to items of its size
            window = min(int(size), len(words)) - WORDS + 1
            least = self.threshold * (window + size - WORDS + 1) / (1 + self.threshold)
            mine = hits[owned == size]
            low, high = max(0, int(mine[0]) - window + 1), min(full - window, int(mine[-1]))
            starts = np.arange(low, high + 1)
            inside = np.searchsorted(mine, starts + window) - np.searchsorted(mine, starts)
            starts, same_size = starts[inside >= least - 1e-9], np.flatnonzero(self.sizes == size)
            for near in np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1) if len(starts) else ():
                passage, places = words[near[0] : near[-1] + window + WORDS - 1], near - near[0]
                marks = _fingerprints(_shingle_hashes(_word_hashes(passage)), places, window)
                candidates = defaultdict(list)
                for n, mark in enumerate(marks):
                    alike = reduce(np.logical_or, (b[v, same_size] for b, v in zip(self.blocks, mark.reshape(1).view(np.uint8), strict=True)))
                    for k in same_size[alike & (np.bitwise_count(self.prints[same_size] ^ mark) <= RADIUS)].tolist():
                        candidates[k].append(n)
                for k, found in candidates.items():
                    scores = similarities(passage, places[found], window, self.items[k][1])
                    top = int(np.argmax(scores))
                    if scores[top] >= self.threshold:
                        start = int(near[found[top]])
                        best[k] = max(best.get(k, (0,)), (float(scores[top]), -start, start + window + WORDS - 2))
        for k, (s, start, end) in best.items():
            yield self.items[k][0], s, -start, end


def _item_blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for i, t in benchmark.where(F.col(text).isNotNull()).select(F.col(key).cast("long"), text).toLocalIterator():
        block.append((i, t))
        chars += len(t)
        if len(block) == ITEMS or chars >= ITEM_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", short_inside: bool = False) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Args:
        docs: Documents; every text is searched whole.  Other columns are ignored.
        benchmark: Items.  They are compared with all documents in blocks of bounded size.
        threshold: Least weighted similarity of a document's window and the item.
        short_inside: Whether items of fewer than five words are also looked for inside
            longer documents, where so few words often stand by chance.

    Returns:
        ``key``, ``item_id``, ``similarity``, and ``first_word`` and ``last_word`` of
        the most similar window (the first one, on a tie).  Case and punctuation don't
        count.  Null and empty texts match nothing.  Items of fewer than five words
        match only exactly these words, with a similarity of 1.  Repeated rows give repeated
        results; an empty table on either side gives an empty result.
    """
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shape = f"{key} long, item_id long, similarity double, first_word long, last_word long"
    found = []
    for block in _item_blocks(benchmark, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(Items(block, threshold, short_inside))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("key").to_pylist(), batch.column("text"), strict=True)
                made = [(k, *match) for k, t in pairs for match in shared.value.matches(t.as_py())]
                columns = list(zip(*made, strict=True)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [key, "item_id", "similarity", "first_word", "last_word"])

        found.append(rows.mapInArrow(search, shape))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], shape)
