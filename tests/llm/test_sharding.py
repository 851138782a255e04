from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import ODD, documents
from tierline.llm.sharding import shard_by_size, smallest_capacity


@pytest.mark.parametrize("sizes", [[5], [3, 1, 4, 1, 5, 9, 2, 6], [1] * 9, [9, 1, 1, 1, 9]])
@pytest.mark.parametrize("shards", [1, 2, 3, 4])
def test_capacity_is_the_best_of_all_partitions(sizes, shards):
    inner = range(1, len(sizes))
    best = min(
        max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        for k in range(min(shards, len(sizes)))
        for cuts in combinations(inner, k)
    )
    capacity, cuts = smallest_capacity(np.array(sizes), shards)
    assert capacity == best
    assert max(sum(sizes[a:b]) for a, b in zip((0, *cuts), cuts)) == best and cuts[-1] == len(sizes)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [*ODD, *ODD] + [f"text {i} " * 20 for i in range(900)] + ["copied text " * 10] * 200
    rows = shard_by_size(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    place, total, slots = {}, {}, {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 8
        assert place.setdefault(text, r.shard) == r.shard
        total[r.shard] = total.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = sorted(total.values())[:-1]  # the copied text fills a shard of its own
    assert len(total) == 5 and max(others) - min(others) < 1500


def test_empty_table(spark):
    assert shard_by_size(documents(spark, []), shards=3).collect() == []
