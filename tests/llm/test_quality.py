import random

import numpy as np

from tests.llm.rows import ODD, documents
from tierline.llm import quality


def sample(n, seed):
    """Made-up texts: plain sentences (1) and lines of shouted or decorated words (0)."""
    pick, texts, labels = random.Random(seed), [], []
    for i in range(n):
        words = ["".join(pick.choices("aeiourstln", k=pick.randrange(2, 9))) for _ in range(pick.randrange(5, 80))]
        labels.append(i % 2)
        texts.append(" ".join(words) + "." if i % 2 else pick.choice([" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]))
    return texts, labels


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = sample(600, 1)
    docs = documents(spark, [*texts, *ODD])
    marks = [(i, y) for i, y in enumerate(labels)] + [(0, None), (None, 1), (10**9, 1), (1, 1)]
    model = quality.train(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    fresh, truth = sample(400, 2)
    rows = sorted(quality.score(documents(spark, [*fresh, *ODD]), model).collect())
    assert len(rows) == 400 + len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert np.mean([r.predicted == y for r, y in zip(rows, truth)]) > 0.95
    assert rows[400].score == rows[401].score  # null and empty


def test_documents_that_share_a_key_count_once(spark):
    texts, labels = sample(100, 3)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    docs = documents(spark, texts)
    once, often = (quality.train(d, marks) for d in (docs, docs.union(docs).union(docs)))
    assert once.prior == often.prior and (once.leaf == often.leaf).all()


def test_without_labels_every_text_gets_the_prior(spark):
    docs = documents(spark, ["a", None])
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(documents(spark, []), model).collect() == []


def test_flattened_trees_equal_a_walk_down_each_tree():
    pick = np.random.default_rng(5)
    x = pick.normal(size=(300, 4))
    model = quality.fit(x, (x[:, 0] + x[:, 1] ** 2 > 0.5).astype(int), trees=7, depth=3)
    for row, p in zip(x[:50], model.probability(x[:50]), strict=True):
        total = model.prior
        for f, t, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[f[node]] > t[node] else 1)
            total += leaf[node - 7]
        assert np.isclose(p, 1 / (1 + np.exp(-total)))
