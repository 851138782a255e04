"""Token ids of a corpus as compressed binary segments.

A segment is one row of a Parquet table: the ids of some consecutive documents
in blocks of 256.  A block stores its smallest id, and each id less that minimum
in a bit width that suits most of them; the few that need more bits go to a list
of exceptions (patched frame of reference).  Block starts are indexed, so a
reader can decode any document without the ones before it.  Spark commits the
files, on any store it writes to, and a repeated task leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.shared import by_size
from tierline.llm.vocabulary import load

BLOCK = 256
#: Share of a block's ids that its bit width must hold; the others are exceptions.
PERCENTILE = 0.97
#: A segment ends with the document that brings it to this many ids.
SEGMENT = 1 << 19
#: Text units whose ids a worker remembers, and bytes of text it encodes at a time.
REMEMBERED = 1_500_000
SLICE = 12_000_000

# The characters that the tokenizer's split pattern counts as white space.
_BLANK = " \t\n\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Texts where a space touches other white space or an end, or that hold the mark used to cut at spaces.
_UNEVEN = f"[{_BLANK}] | [{_BLANK}]|^[{_BLANK}]|[{_BLANK}]$|\\x00"

SEGMENT_SCHEMA = (
    "part int, segment int, start long, doc_ids array<long>, lengths array<long>, "
    "minimum binary, width binary, block_start binary, packed binary, exception_block binary, exception_at binary, exception binary"
)


class TextEncoder:
    """Encodes texts exactly as a byte-level BPE tokenizer does, asking it once for each distinct word.

    Such a tokenizer never merges across the start of white space, so a text can be
    cut before each single space.  Texts with uneven white space are encoded whole.
    """

    def __init__(self, spec: str):
        self.tokenizer = load(spec)
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; there must be no null."""
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        whole = iter(self._ask(texts.filter(uneven).to_pylist()))
        cut = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(uneven)), " ", "\0 "), "\0")
        words = cut.flatten().dictionary_encode()
        place, ids, ends = self._look_up(words.dictionary.to_pylist())
        at = place[words.indices.to_numpy()]
        starts, sizes = (ends - np.diff(ends, prepend=0))[at], np.diff(ends, prepend=0)[at]
        after = np.concatenate([[0], np.cumsum(sizes)])
        limits = after[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        source = np.repeat(starts - after[:-1], sizes)
        source += np.arange(len(source))
        plain = iter(np.split(ids[source], limits[1:-1])) if len(cut) else iter(())
        return [next(whole) if odd else next(plain) for odd in uneven.to_pylist()]

    def _ask(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 4096):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + 4096], add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's place in a list of ids that ends at ``ends``; new words are encoded."""
        place = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(place < 0)
        new = [words[i] for i in missing]
        ids, sizes = [self.ids], []
        for at in range(0, len(new), 4096):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new[at : at + 4096], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        first = len(self.ends)
        place[missing] = np.arange(first, first + len(new))
        every, ends = np.concatenate(ids), np.concatenate([self.ends, len(self.ids) + np.cumsum(sizes, dtype=np.int64)])
        if len(self.known) + len(new) <= REMEMBERED:
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            self.ids, self.ends = every, ends
        return place, every, ends


_encoders: dict[int, TextEncoder] = {}


def _encoder(spec: str) -> TextEncoder:
    """This worker's encoder, kept from task to task."""
    key = zlib.crc32(spec.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of unsigned 32-bit ids in patched frame-of-reference form; the last is filled up with its last id."""
    short = -len(ids) % BLOCK
    rows = np.concatenate([ids, np.repeat(ids[-1:], short)]).astype(np.uint32).reshape(-1, BLOCK)
    low = rows.min(axis=1, initial=2**32 - 1)
    rest = rows - low[:, None]
    width = _bits(np.partition(rest, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]) if len(rows) else np.zeros(0, np.uint8)
    over = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    block, at = np.nonzero(over)
    exceptions = rest[over]
    rest[over] = 0
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        kind = 2 if w <= 16 else 4
        bits = np.unpackbits(rest[mine].astype(f">u{kind}").view(np.uint8).reshape(-1, kind), axis=1)[:, -int(w) :]
        packed[starts[mine][:, None] + np.arange(BLOCK // 8 * int(w))] = np.packbits(np.ascontiguousarray(bits).reshape(len(mine), -1), axis=1)
    return {
        "minimum": low.astype("<u4").tobytes(), "width": width.tobytes(), "block_start": starts.astype("<u8").tobytes(), "packed": packed.tobytes(),
        "exception_block": block.astype("<u4").tobytes(), "exception_at": at.astype(np.uint8).tobytes(), "exception": exceptions.astype("<u4").tobytes(),
    }


def unpack(segment: dict[str, bytes], first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; default: to the end, filling included) of a packed segment."""
    low, width = np.frombuffer(segment["minimum"], "<u4"), np.frombuffer(segment["width"], np.uint8)
    last = len(low) * BLOCK if last is None else last
    blocks = slice(first // BLOCK, -(-last // BLOCK))
    low, width, starts = low[blocks], width[blocks], np.frombuffer(segment["block_start"], "<u8")[blocks].astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    rows = np.zeros((len(low), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        kind = 2 if w <= 16 else 4
        bits = np.unpackbits(packed[starts[mine][:, None] + np.arange(BLOCK // 8 * int(w))], axis=1).reshape(-1, int(w))
        wide = np.zeros((len(bits), kind * 8), np.uint8)
        wide[:, -int(w) :] = bits
        rows[mine] = np.packbits(wide, axis=1).view(f">u{kind}").reshape(len(mine), BLOCK)
    block = np.frombuffer(segment["exception_block"], "<u4").astype(np.int64) - blocks.start
    here = (block >= 0) & (block < len(low))
    rows[block[here], np.frombuffer(segment["exception_at"], np.uint8)[here]] = np.frombuffer(segment["exception"], "<u4")[here]
    rows += low[:, None]
    return rows.reshape(-1)[first - blocks.start * BLOCK : last - blocks.start * BLOCK]


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write their ids to ``path``, in ascending order of ``key``.

    Every document ends with ``end_id``; a null or empty text has that id alone.
    Rows with a null key come first, and repeated keys are all written.  Other
    columns are ignored.  An empty table writes an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(shared.value), TaskContext.get().partitionId()
        number, start, held, keys, found = 0, 0, 0, [], []

        def row() -> pa.RecordBatch:
            fields = {"part": part, "segment": number, "start": start, "doc_ids": keys, "lengths": [len(x) + 1 for x in found[::2]]}
            return pa.RecordBatch.from_pylist([fields | pack(np.concatenate(found))], schema)

        for batch in batches:
            for some in by_size(batch, "text", SLICE):
                for k, ids in zip(some.column("key").to_pylist(), encode(some.column("text")), strict=True):
                    keys.append(k)
                    found += (ids, end)
                    held += len(ids) + 1
                    if held >= SEGMENT:
                        yield row()
                        number, start, held, keys, found = number + 1, start + held, 0, [], []
        if found:
            yield row()

    words, longs = pa.binary(), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("lengths", longs)]
                       + [(n, words) for n in ("minimum", "width", "block_start", "packed", "exception_block", "exception_at", "exception")])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.col("key")).sortWithinPartitions("key", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (32-bit, little-endian)."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))  # a row per file
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(segment["lengths"])
                ids = unpack(segment, 0, int(ends[-1])).astype("<u4").tobytes()
                starts = ends - segment["lengths"]
                cut = [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(segment["doc_ids"], pa.int64()), pa.array(starts + segment["start"] + segment["before"]), pa.array(segment["lengths"], pa.int64()), pa.array(cut, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return stored.join(F.broadcast(offsets), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
