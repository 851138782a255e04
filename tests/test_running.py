"""Running totals computed per day and across days equal a brute-force prefix over all rows."""

import datetime as dt
import random

from tierline.operators.running import running
from tierline.taxi.zones import zone_name_conflicts


def test_running_sum_and_strict_max_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"f{i}", start + dt.timedelta(hours=rng.randrange(0, 24 * 5)), rng.choice([None, 1, 2, 5]))
            for i in range(60)]
    df = spark.createDataFrame(rows, "name string, t timestamp, v int")
    summed = {r.name: r.running for r in running(df, "t", "v", "sum", inclusive=True).collect()}
    maxed = {r.name: r.running for r in running(df, "t", "v", "max", inclusive=False).collect()}
    for name, t, _ in rows:
        upto = [v for _, u, v in rows if u <= t and v is not None]
        before = [v for _, u, v in rows if u < t and v is not None]
        assert summed[name] == sum(upto)
        assert maxed[name] == (max(before) if before else None)


def test_zone_name_conflicts_fold_case_and_space_but_keep_accents(spark):
    # Zone names made up for the test.
    zones = [(1, "North", "Ård Park", None), (2, "North ", "ård park", None), (3, "North", "Ard Park", None),
             (4, "South", "Mill", None), (5, "South", "Mill", None), (0, "South", "Mill", None),
             (None, "South", "Mill", None), (6, "East", "Solo", None)]
    df = spark.createDataFrame(zones, "LocationId int, Borough string, Zone string, service_zone string")
    got = {(r.zone_key, r.borough_key): (r.location_ids, r.variants) for r in zone_name_conflicts(df).collect()}
    assert got == {("ård park", "north"): ([1, 2], 2), ("mill", "south"): ([4, 5], 1)}
