import random

import numpy as np
import pytest
import xxhash

from tests.llm.rows import ODD, documents
from tierline.llm import simhash_dedup
from tierline.llm.shared import components
from tierline.llm.simhash_dedup import BKTree, near_duplicates


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_bk_tree_finds_what_a_full_comparison_finds():
    pick = random.Random(1)
    base = [pick.getrandbits(64) for _ in range(20)]
    prints = np.array(sorted({b ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for b in base for _ in range(15)}), np.uint64)
    for radius in (0, 2, 5):
        found = {(q, t) for a, b in BKTree(prints).within(prints, radius) for q, t in zip(a.tolist(), b.tolist(), strict=True)}
        assert found == {(i, j) for i, p in enumerate(prints) for j, r in enumerate(prints) if int(p ^ r).bit_count() <= radius}


@pytest.mark.parametrize("tree_size", [3, 4096])
def test_groups_equal_a_full_comparison(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", tree_size)
    pick = random.Random(2)
    texts = [*ODD, *ODD]
    for _ in range(8):
        base = [pick.choice("abcdefgh") * pick.randrange(1, 4) for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            copy[pick.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    prints = [slow_fingerprint(t) for t in texts]
    expected = slow_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - len(ODD)


def test_components_of_a_long_chain_and_an_empty_table(spark):
    order = list(range(200))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])], "a long, b long")
    assert {(r.node, r.component_id) for r in components(links, "a", "b").collect()} >= {(n, 0) for n in range(1, 200)}
    assert near_duplicates(documents(spark, [])).collect() == []
