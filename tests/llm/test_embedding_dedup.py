import numpy as np
import pytest

from tierline.llm import embedding_dedup
from tierline.llm.embedding_dedup import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, copies int"


def slow(rows, threshold=0.98):
    sound = {}
    for i, v, label in rows:
        x = np.array([np.nan if c is None else c for c in v or []], np.float32).astype(float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            sound[i] = (label, x / np.sqrt((x**2).sum()))
    links = {i: {j for j, (m, y) in sound.items() if i in sound and j != i and sound[i][0] == m and len(y) == len(sound[i][1]) and sound[i][1] @ y >= threshold} for i, _, _ in rows}
    lowest = {i: i for i in links}
    for _ in rows:
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), lowest[i], lowest[i] == i) for i in links}


@pytest.mark.parametrize("cell", [7, 2048])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    pick = np.random.default_rng(9)
    base = pick.normal(size=(40, 16))
    x = np.concatenate([base + pick.normal(size=base.shape) * s for s in (0, 0.05, 0.1, 0.15, 0.2)] + [base[:3].repeat(9, 0)])
    rows = [(i, v.tolist(), int(i % 40 % 3)) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0], [1.0, 2.0, 0.0], [1e30] * 16, [2e30] * 16]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None), (2001, x[0].tolist(), None)]
    found = near_duplicates(spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA).repartition(4)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == slow(rows)
    assert len(found) == len(rows)


def test_empty_and_useless_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(1, None, None, "x", 5)], SCHEMA)).collect()] == [(1, 0, 1, True)]
