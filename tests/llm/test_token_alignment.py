from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import ODD, documents
from tierline.llm import token_alignment
from tierline.llm.token_alignment import align_tokens, merge, printable_bytes
from tierline.llm.vocabulary import piece_model, tokenizer_spec

# Made-up texts; the tokenizers change the one with the low line
TEXTS = [*ODD, "The ferry left at nine. It's late!", "The ferry left at nine. It's late!", "▁ changed", "a\n\n\n b" * 40, "漢字とferry" * 30]


def slow(texts):
    """Every pair of tokens that share a byte, found token by token."""
    import json

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    spec = tokenizer_spec(None, "byte_bpe_50k.json")
    letters, names = printable_bytes(), {i: p for p, i in json.loads(spec)["model"]["vocab"].items()}
    bytewise, piecewise = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=piece_model(None, "piece_bpe_32k.model"))
    bytewise.encode_special_tokens = True
    links, rows = [], []
    for text in texts:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = piecewise.encode(text or "")
        bytes_a = [bytes(letters[c] for c in names[i]) for i in a]
        pieces = [piecewise.id_to_piece(i) for i in b]
        bytes_b = [bytes.fromhex(p[3:5]) if piecewise.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        links.append([(i, j) for i, ea, x in zip(a, ends_a, bytes_a) for j, eb, y in zip(b, ends_b, bytes_b) if ea - len(x) < eb and eb - len(y) < ea])
        both = sorted(set(ends_a) & set(ends_b))
        groups = defaultdict(lambda: ([], []))
        for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, ends):
                groups[np.searchsorted(both, end)][side].append(str(i))
        rows.append((len(a), len(b), len(both), ";".join("|".join(map(",".join, groups[g])) for g in range(len(both)))))
    counts = Counter(x for found in links for x in found)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*r[:3], len(x), sum(counts[y] == best[y[1]] for y in x), sum(map(counts.get, x)), r[3]) for r, x in zip(rows, links)]


def aligned(spark, texts, **options):
    spec, model = tokenizer_spec(None, "byte_bpe_50k.json"), piece_model(None, "piece_bpe_32k.model")
    return align_tokens(documents(spark, texts), spec, model, **options)


def test_matches_a_slow_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100)
    monkeypatch.setattr(token_alignment, "STRETCH", 3)
    found = sorted(aligned(spark, TEXTS).collect())
    assert [tuple(r[1:]) for r in found] == slow(TEXTS)


def test_long_texts_and_digests(spark):
    from hashlib import sha256

    texts = ["ferry crossing, " * 20_000, None]
    long, null = sorted(aligned(spark, texts, digests=True).collect())
    (expected, _) = sorted(aligned(spark, texts).collect())
    assert long.groups == sha256(expected.groups.encode()).hexdigest() and long.n_a > 50_000
    assert null.groups == "" and null.n_links == 0


def test_empty_table(spark):
    assert aligned(spark, [""]).count() == 1
    assert aligned(spark, ["x"]).where("n_a < 0").collect() == []


def test_merge_stops_only_at_shared_ends():
    a, b = np.array([2, 5, 6, 9]), np.array([1, 5, 9])
    link_a, link_b, cut_a, cut_b = merge(a, b, np.array([1, 3]))
    assert sorted(zip(link_a.tolist(), link_b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (3, 2)]
    assert sorted(cut_a.tolist()) == [1, 3] and sorted(cut_b.tolist()) == [1, 2]
