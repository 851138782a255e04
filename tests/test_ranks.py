import random

from tierline.operators.ranks import exact_percentiles


def test_percentiles_match_sorting(spark):
    rng = random.Random(7)
    groups = {
        ("hot", 1): [rng.choice([rng.uniform(-50, 50), rng.randint(-3, 3), 0.001 * rng.random()]) for _ in range(5000)],
        ("equal", None): [2.5] * 300,
        (None, 2): [9.0],
        ("some null", 1): [1.0, None, 3.0, None],
        ("none", 1): [None],
    }
    rows = [(*k, v if v is None else float(v)) for k, values in groups.items() for v in values]
    wanted = {"low": 1, "half": 50, "high": 99, "all": 100}
    found = exact_percentiles(spark.createDataFrame(rows, "name string, part int, v double"), ["name", "part"], "v", wanted)
    expected = set()
    for key, values in groups.items():
        ordered = sorted(v for v in values if v is not None)
        if ordered:
            expected.add((*key, *(float(ordered[-(-len(ordered) * p // 100) - 1]) for p in wanted.values())))
    assert set(map(tuple, found.collect())) == expected
