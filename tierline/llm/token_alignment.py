"""Align the tokens that two tokenizers give the same texts, and rate each link by how common it is in the corpus.

Texts are handled in blocks.  A block's texts are tokenized and merged once and
written down: each document as a list of numbers of token pairs, and the block's
distinct pairs with their counts.  The pairs of all blocks are then summed in Spark,
and what each one is worth goes back to the blocks that hold it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.shared import by_size, saved, utf8

#: Most bytes of text in a block, unless one document is longer.
BLOCK_BYTES = 4_000_000
#: Tokens after which a text is cut at the next place where tokens of both kinds end, so that none holds the others up.
STRETCH = 64
#: How byte-level tokenizers of this family split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PAIRS = "array<struct<a: int, b: int, n: long>>"
_ARROW_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]


def printable_bytes() -> dict[str, int]:
    """The characters with which byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_tokenizer(spec: str):
    """Tokenizer and the bytes of each id, from the JSON text of a byte-level BPE."""
    import tiktoken

    letters, parts = printable_bytes(), json.loads(spec)
    special = {t["id"] for t in parts["added_tokens"]}  # inside texts these are plain text
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in parts["model"]["vocab"].items() if i not in special}
    pieces = dict(zip(ranks.values(), ranks))
    tokenizer = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return tokenizer, pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def piece_tokenizer(model: bytes):
    """Tokenizer and the bytes of each id, from the contents of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    ids = list(range(tokenizer.get_piece_size()))
    pieces = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, tokenizer.id_to_piece(ids))]
    return tokenizer, pa.array(pieces, pa.large_binary())


def _joined(pieces: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The pieces of all ids in a row, and where each one ends."""
    found = pieces.take(pa.array(ids))
    _, offsets, data = found.buffers()
    return memoryview(data or b"").cast("B"), np.frombuffer(offsets, np.int64, len(ids) + 1)[1:]


def merge(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge two ways to cut the same bytes, in all documents at once.

    Args:
        ends_a, ends_b: Where each token ends, over all documents in a row.
        last_a: Each document's last token of the first kind.

    Returns:
        The two sides of every link between tokens that share a byte, and the last
        tokens of both kinds in every group, each in no particular order.
    """
    # Long documents are merged in stretches, each from one shared end to a later one
    is_end = np.zeros(int(ends_a[-1]) + 1, bool)
    is_end[ends_b] = True
    shared = np.flatnonzero(is_end[ends_a])
    stops = np.union1d(last_a, shared[np.searchsorted(shared, np.arange(STRETCH, len(ends_a), STRETCH))])
    a = np.append(0, stops[:-1] + 1)
    b = np.append(0, np.searchsorted(ends_b, ends_a[stops[:-1]]) + 1)
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a <= stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


def _write_groups(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> tuple[memoryview, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each token's part ends in it."""
    size = 1 + max(int(i.max()) for i in ids)
    signs = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], pa.large_binary())
    parts = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    before = np.append(0, cuts[1][:-1] + 1), cuts[0] + 1  # tokens of the other kind that come first
    for kind in (0, 1):
        code = ids[kind].astype(np.int64)
        code[cuts[kind]] += size * (kind + 1)
        parts[np.arange(len(code)) + np.repeat(before[kind], np.diff(cuts[kind], prepend=-1))] = code
    return _joined(signs, parts)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; bytes of equal weight stand together."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n).T.copy().view("<u4").ravel()


def _encoded(texts: list[bytes], tokenizer) -> list[np.ndarray]:
    return [np.fromiter(tokenizer(t.decode()), np.int32) for t in texts]


def _align(some: pa.RecordBatch, spec: str, model: bytes, digests: bool) -> tuple[dict[str, list], dict[str, np.ndarray]]:
    """Each document's columns, and the distinct token pairs with their counts."""
    (bytewise, pieces_a), (piecewise, pieces_b) = byte_tokenizer(spec), piece_tokenizer(model)
    texts = [t.as_py() for t in some.column("text")]
    rows = {c: [0] * len(texts) for c in [*_DOCUMENT, "n_pairs"]} | {"groups": [""] * len(texts), "pairs_held": [None] * len(texts)}
    places = [i for i, t in enumerate(texts) if t]
    a = _encoded([b" " + texts[i] for i in places], bytewise.encode_ordinary)
    b = _encoded([texts[i] for i in places], piecewise.encode)

    def whole(ids: list[np.ndarray], pieces: pa.Array) -> Iterator[bool]:
        """Whether the tokens of each document spell it out."""
        if not ids:
            return
        data, ends = _joined(pieces, np.concatenate(ids))
        stop = np.append(0, ends)[np.cumsum([0, *map(len, ids)])].tolist()
        yield from (data[x:y] == b" " + texts[i] for i, x, y in zip(places, stop, stop[1:]))

    good = [x and y for x, y in zip(whole(a, pieces_a), whole(b, pieces_b), strict=True)]
    places, a, b = ([x for x, ok in zip(each, good) if ok] for each in (places, a, b))
    if not places:
        return rows, {}
    sizes_a, sizes_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
    ids = np.concatenate(a), np.concatenate(b)
    del a, b
    last = np.cumsum(sizes_a) - 1
    link_a, link_b, *cuts = merge(_joined(pieces_a, ids[0])[1], _joined(pieces_b, ids[1])[1], last)
    cuts = tuple(map(np.sort, cuts))
    n_groups = np.diff(np.searchsorted(cuts[0], last), prepend=-1)

    codes, pairs = pd.factorize(ids[0][link_a].astype(np.int64) << 32 | ids[1][link_b])
    document = np.repeat(np.arange(len(places)), sizes_a)[link_a]
    del link_a, link_b
    held, times = np.unique(document * len(pairs) + codes, return_counts=True)
    owner = np.searchsorted(held, np.arange(len(places) + 1) * len(pairs)).tolist()
    n_links = np.bincount(document, minlength=len(places))
    text, ends = _write_groups(ids, cuts)
    stop = np.append(0, ends)[np.append(0, np.cumsum(sizes_a + sizes_b))].tolist()
    for k, i in enumerate(places):
        numbers, own = held[owner[k] : owner[k + 1]] - k * len(pairs), times[owner[k] : owner[k + 1]]
        groups = text[stop[k] : stop[k + 1] - 1]
        rows["groups"][i] = sha256(groups).hexdigest() if digests else bytes(groups).decode()
        rows["n_pairs"][i], rows["pairs_held"][i] = len(own), _packed(np.append(np.diff(numbers, prepend=0), own))
    for column, values in zip(_DOCUMENT, (sizes_a, sizes_b, n_groups, n_links)):
        for i, v in zip(places, values.tolist()):
            rows[column][i] = v
    return rows, {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": np.bincount(codes)}


def align_tokens(docs: DataFrame, spec: str, model: bytes, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """Align two tokenizations of every whole text, by the bytes that the tokens stand for.

    Args:
        docs: Documents; columns other than ``key`` and ``text`` are ignored.
        spec: JSON text of a byte-level BPE (A), which gets each text after a space.
        model: Contents of a SentencePiece model that adds that space itself (B).
        digests: Return the SHA-256 of the groups in their place.

    Returns:
        ``key``; ``n_a`` and ``n_b`` tokens; ``n_groups``, cut wherever tokens of both
        kinds end; ``n_links``, pairs of tokens that share a byte; ``n_best``, links as
        common in the corpus as any of their B id; ``count_sum``, how often the corpus
        holds each link's pair of ids, summed over links; and ``groups``, ids as
        ``a1,a2|b1;a3|b2,b3``.

        A text that is null or empty, or that a tokenizer changes, has no tokens: zeros
        and empty groups.  Repeated rows are all returned, and all count; an empty table
        gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))
    rows = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"))
    counts = ", ".join(f"{c} long" for c in _DOCUMENT)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            for some in by_size(batch, "text", BLOCK_BYTES):
                found, pairs = _align(some, *shared.value, digests)
                n, block = some.num_rows, (part << 32) | next(number)
                columns = {c: pa.array(v, pa.string() if c == "groups" else pa.binary() if c == "pairs_held" else pa.int64()) for c, v in found.items()}
                yield pa.record_batch({"block": pa.array([block] * n), "key": some.column("key"), **columns, "pairs": pa.nulls(n, _ARROW_PAIRS)})
                if pairs:
                    kinds = [f.type for f in _ARROW_PAIRS.value_type]
                    items = pa.StructArray.from_arrays([pa.array(v).cast(t) for v, t in zip(pairs.values(), kinds)], list(pairs))
                    one = {c: pa.nulls(1, v.type) for c, v in columns.items()}
                    listed = pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)
                    yield pa.record_batch({"block": pa.array([block]), "key": pa.nulls(1, pa.int64()), **one, "pairs": listed})

    def rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("i").to_numpy())
        total, best = pairs.column("total").to_numpy()[order], pairs.column("best").to_numpy()[order]
        n_best, count_sum = [], []
        for n, held in zip(documents.column("n_pairs").to_pylist(), documents.column("pairs_held").to_pylist(), strict=True):
            numbers, times = np.split(_unpacked(held, 2 * n).astype(np.int64), 2) if n else (np.zeros(0, np.int64),) * 2
            numbers = np.cumsum(numbers)
            n_best.append(int(times[best[numbers]].sum()))
            count_sum.append(int(times @ total[numbers]))
        made = {c: documents.column(c) for c in _DOCUMENT} | {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
        return pa.table({key: documents.column("key"), **made, "groups": documents.column("groups")})

    blocks = saved(rows.mapInArrow(align, f"block long, key long, {counts}, n_pairs long, groups string, pairs_held binary, pairs {_PAIRS}"), "aligned")
    held = blocks.where("pairs is not null").select("block", F.posexplode("pairs").alias("i", "pair")).select("block", "i", "pair.*")
    totals = held.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # One B id meets as many A ids at most as their vocabulary has
    rated = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))
    worth = held.join(rated, ["a", "b"]).select(F.col("block").alias("of_block"), "i", "total", "best")
    documents = blocks.where("pairs is null").drop("pairs")
    joined = documents.groupBy("block").cogroup(worth.groupBy("of_block"))
    return joined.applyInArrow(rate, f"{key} long, {counts}, n_best long, count_sum long, groups string")
