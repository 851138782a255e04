"""Encode and decode a corpus with a word-level BPE tokenizer, asking it once for each distinct word.

Documents are handled in blocks.  A block's distinct words are numbered, and its
documents become lists of those numbers.  The words of all blocks meet in one
table, dealt by a hash of the word, where each distinct word is encoded once.  Its
ids go back to the blocks that hold it and take the word's places.  Decoding looks every id
up in the vocabulary, whose size is fixed.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import by_size, utf8
from tierline.llm.vocabulary import load, pieces

#: Most bytes of text in a block, unless one document is longer.
BLOCK_BYTES = 32_000_000


#: Groups of words for each task that encodes them, so that tasks get even shares.
GROUPS_PER_TASK = 4
_PACKED = pa.struct([("size", pa.int64()), ("data", pa.binary())])
_WORDS = pa.schema([("group", pa.int32()), ("block", pa.int64()), ("numbers", _PACKED), ("words", _PACKED)])
_IDS = pa.schema([("block", pa.int64()), ("numbers", _PACKED), ("lengths", _PACKED), ("ids", _PACKED)])


class Numbers(defaultdict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__(count().__next__)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[np.ndarray], list[bytes]]]:
    """Each block's key, document keys, documents as word numbers, and distinct words.

    The block's key holds a checksum of its words.  Blocks are cut twice, once for
    the words and once for the documents; should a repeated task ever see other
    rows, the keys differ and the job stops instead of mixing up words.
    """
    part, number = TaskContext.get().partitionId(), count()
    for batch in batches:
        for some in by_size(batch, "text", BLOCK_BYTES):
            words = Numbers()
            # bytes.split() cuts at ASCII white space, which no token crosses
            texts = [np.fromiter(map(words.__getitem__, t.as_py().split()), np.uint32) for t in some.column("text")]
            distinct = list(words)
            check = zlib.crc32(b" ".join(distinct))
            yield (part << 44) | (next(number) << 32) | check, some.column("key"), texts, distinct


def _packed(values: np.ndarray | bytes) -> dict:
    """A compressed column value with its size."""
    data = values if isinstance(values, bytes) else values.tobytes()
    return {"size": len(data), "data": pa.compress(data, "zstd", asbytes=True)}


def _unpacked(value: dict) -> bytes:
    return pa.decompress(value["data"], value["size"], "zstd", asbytes=True) if value["size"] else b""


def _words(groups: int):
    """Each block's distinct words and their numbers, dealt into ``groups`` by a hash of the word."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, distinct in _blocks(batches):
            if not distinct:
                continue
            group = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct)) % groups
            order = np.argsort(group, kind="stable").astype(np.uint32)
            found, starts = np.unique(group[order], return_index=True)
            for g, numbers in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
                some = b" ".join([distinct[i] for i in numbers.tolist()])
                row = {"group": g, "block": block, "numbers": _packed(np.diff(numbers, prepend=np.uint32(0))), "words": _packed(some)}
                yield pa.RecordBatch.from_pylist([row], _WORDS)

    return words


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, keys, texts, distinct in _blocks(batches):
        for at in range(0, len(texts), 1000):
            some = [pa.compress(t.tobytes(), "zstd", asbytes=True) for t in texts[at : at + 1000]]
            n = len(some)
            columns = [pa.array(np.full(n, block)), keys.slice(at, n), pa.array([len(t) for t in texts[at : at + 1000]], pa.int64()), pa.array(some, pa.binary()), pa.array(np.full(n, len(distinct)))]
            yield pa.record_batch(columns, ["block", "key", "n_words", "words", "n_distinct"])


def encode_and_decode(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Args:
        docs: Documents; columns other than ``key`` and ``text`` are ignored.
        spec: JSON text of a BPE tokenizer that drops white space.

    Returns:
        ``key``, ``n_tokens``, ``ids`` (32-bit little-endian) and ``decoded`` (UTF-8:
        the pieces of all ids, special ones included, joined by spaces).  A null,
        empty or blank text has no ids and decodes to an empty text.  Repeated
        rows are all returned; an empty table gives an empty result.
    """
    return _encoded(docs, spec, key, text, lambda ids, decoded: (ids, decoded), "ids binary, decoded binary")


def encode_digests(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As :func:`encode_and_decode`, with SHA-256 digests in place of the ids and decoded texts."""
    from hashlib import sha256

    def digests(ids: bytes, decoded: bytes) -> tuple[str, str]:
        return sha256(ids).hexdigest(), sha256(decoded).hexdigest()

    return _encoded(docs, spec, key, text, digests, "ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, spec: str, key: str, text: str, finish, columns: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces(spec))
    rows = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load(shared.value), {}  # a task sees its share of the distinct words, each from many blocks
        for batch in batches:
            for row in batch.to_pylist():
                words = _unpacked(row["words"]).split(b" ")
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 4096):
                    found = tokenizer.encode_batch_fast([w.decode() for w in new[at : at + 4096]], add_special_tokens=False)
                    known.update((w, e.ids) for w, e in zip(new[at : at + 4096], found, strict=True))
                ids = [known[w] for w in words]
                lengths, flat = np.fromiter(map(len, ids), "<u4", len(ids)), np.fromiter(chain.from_iterable(ids), "<u4")
                made = {"block": row["block"], "numbers": row["numbers"], "lengths": _packed(lengths), "ids": _packed(flat)}
                yield pa.RecordBatch.from_pylist([made], _IDS)

    def join(documents: pa.Table, words: pa.Table) -> pa.Table:
        names, ids = [f.split()[0] for f in columns.split(", ")], {}
        for row in words.to_pylist():
            numbers = np.cumsum(np.frombuffer(_unpacked(row["numbers"]), np.uint32)).tolist()
            ends = 4 * np.cumsum(np.frombuffer(_unpacked(row["lengths"]), "<u4"), dtype=np.int64)
            flat = _unpacked(row["ids"])
            ids.update(zip(numbers, [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        if set(documents.column("n_distinct").to_pylist()) - {len(ids)}:
            raise RuntimeError("the words of a block don't belong to its documents: its rows changed while the job ran")
        ids = [ids[i] for i in range(len(ids))]
        piece = vocabulary.value
        decoded = [b"".join([b" " + piece[i] for i in np.frombuffer(w, "<u4").tolist()]) for w in ids]
        out = []
        for n, packed in zip(documents.column("n_words").to_pylist(), documents.column("words"), strict=True):
            numbers = np.frombuffer(pa.decompress(packed.as_py(), 4 * n, "zstd"), np.uint32).tolist() if n else []
            found = b"".join(map(ids.__getitem__, numbers))
            out.append((len(found) // 4, *finish(found, b"".join(map(decoded.__getitem__, numbers))[1:])))
        made = list(zip(*out, strict=True))
        kinds = [pa.int64()] + [pa.binary() if "binary" in c else pa.string() for c in columns.split(", ")]
        return pa.table([documents.column("key"), *(pa.array(v, k) for v, k in zip(made, kinds, strict=True))], [key, "n_tokens", *names])

    groups = GROUPS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = "struct<size: long, data: binary>"
    words = rows.mapInArrow(_words(groups), f"group int, block long, numbers {packed}, words {packed}").repartition("group")
    encoded = words.mapInArrow(encode, f"block long, numbers {packed}, lengths {packed}, ids {packed}")
    texts = rows.mapInArrow(_documents, "block long, key long, n_words long, words binary, n_distinct long")
    joined = texts.groupBy("block").cogroup(encoded.groupBy("block"))
    return joined.applyInArrow(join, f"{key} long, n_tokens long, {columns}")
