import random
import time

import numpy as np
import pytest

from tests.llm.rows import ODD, documents
from tierline.llm import decontamination
from tierline.llm.decontamination import WORD, Items, find_leaks, similarities, similarity
from tierline.llm.queries import benchmark_leaks


def passage(pick, n):
    return ["".join(pick.choices("abcdefgh", k=pick.randrange(1, 4))) for _ in range(n)]


@pytest.mark.parametrize("items_at_a_time", [3, 4096])
def test_leaks_equal_a_comparison_with_every_window(spark, monkeypatch, items_at_a_time):
    monkeypatch.setattr(decontamination, "ITEMS", items_at_a_time)
    pick = random.Random(7)
    items = [passage(pick, n) for n in (3, 5, 8, 20, 20, 35, 60)]
    texts = [" ".join(passage(pick, 300)) for _ in range(10)]
    for item in items:
        for changes in range(4):
            copy = list(item)
            for _ in range(changes):
                copy[pick.choice([0, 1, -1, len(copy) // 2])] = "x"
            texts += [" ".join(passage(pick, 40) + copy + passage(pick, 40)).upper(), ", ".join(copy), " ".join(copy[2:])]
    texts += ODD
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (None, "... !")], "item_id long, text string")
    rows = find_leaks(documents(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id): r.similarity for r in rows}
    expected = {}
    for d, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        for i, item in enumerate(items):
            n = min(len(item), len(words))
            best = max(similarity(words[s : s + n], item) for s in range(len(words) - n + 1)) if len(item) >= 5 else float(words == item)
            if best >= 0.8:
                expected[d, i] = best
    assert found == pytest.approx(expected) and len(rows) == len(found) > 15
    for r in rows:
        words = WORD.findall(texts[r.doc_id].lower())[r.first_word : r.last_word + 1]
        assert len(words) < 5 or similarity(words, items[r.item_id]) == pytest.approx(r.similarity)


def test_similarities_of_all_windows_equal_those_of_each():
    pick = random.Random(3)
    for _ in range(300):
        words, item = (pick.choices("ab" if pick.random() < 0.5 else "abc", k=pick.randrange(low, 40)) for low in (12, 5))
        size = pick.randrange(1, len(words) - 4)
        starts = np.arange(len(words) - 4 - size + 1)
        assert similarities(words, starts, size, item).tolist() == [similarity(words[s : s + size + 4], item) for s in starts]


def test_a_very_long_item_is_found_in_linear_time():
    pick = random.Random(4)
    item = [f"w{pick.randrange(3000)}" for _ in range(50_000)]
    known, text = Items([(1, " ".join(item))], 0.8), " ".join(["before"] * 9 + item[:-100] + ["after"] * 900)
    began = time.monotonic()
    ((found, score, first, _),) = known.matches(text)
    assert found == 1 and score > 0.99 and first <= 9 and time.monotonic() - began < 10


def test_short_items_inside_longer_documents(spark, scratch):
    documents(spark, ["Well, who AM I now? Who am I?", "yes", "who am", *ODD]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "Who am I?"), (2, "yes"), (3, "who am i")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_leaks(spark, scratch).collect())) == [(0, 1, 1.0, 1, 3), (0, 3, 1.0, 1, 3), (1, 2, 1.0, 0, 0)]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert find_leaks(documents(spark, []), items).collect() == []
    assert find_leaks(documents(spark, ODD), items.limit(0)).collect() == []
