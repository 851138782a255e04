import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierline.operators.changes import apply_changes, latest_per_key

SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double"
T0 = dt.datetime(2024, 1, 1)


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def brute_force(rows):
    """Latest row per (user_id, event_type): greatest ts, then event_id, then value; NULL lowest."""
    def rank(r):
        return tuple((v is not None, v) for v in (r[1], r[0], r[4]))
    best = {}
    for r in rows:
        k = (r[2], r[3])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in latest_per_key(df, ["user_id", "event_type"], ["ts"]).collect()), key=repr)


def test_latest_per_key_handles_nulls_ties_and_repeats(spark):
    rows = [
        (1, at(5), 1, "click", 1.0),
        (2, at(5), 1, "click", 0.5),      # same ts: greater event_id wins
        (3, None, 1, "click", 9.0),       # NULL ts loses
        (4, at(1), None, "click", 1.0),   # NULL key parts group together
        (5, at(2), None, "click", 1.0),
        (6, at(3), 2, " Click", 1.0),     # case and white space matter
        (6, at(3), 2, " Click", 1.0),     # exact repeat collapses
    ]
    got = run(spark, rows)
    assert got == brute_force(rows)
    assert len(got) == 3


def test_changes_older_than_stored_row_are_ignored(spark):
    current = spark.createDataFrame([(1, at(10), 1, "a", 1.0)], SCHEMA)
    changes = spark.createDataFrame([(2, at(5), 1, "a", 2.0), (3, at(1), 2, "a", 3.0)], SCHEMA)
    got = sorted(tuple(r) for r in apply_changes(current, changes, ["user_id", "event_type"], ["ts"]).collect())
    assert got == [(1, at(10), 1, "a", 1.0), (3, at(1), 2, "a", 3.0)]


rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 5),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.sampled_from(["a", "b", "A"]),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0])),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 12), data=st.data())
def test_any_split_order_or_repeat_gives_the_same_target(spark, rows, cut, data):
    rows = [(e, at(t), u, k, v) for e, t, u, k, v in rows]
    expected = brute_force(rows)
    first, second = rows[cut:], rows[:cut]
    order = data.draw(st.permutations([first, second, first]))
    target = None
    for part in order:
        if part:
            target = apply_changes(target, spark.createDataFrame(part, SCHEMA), ["user_id", "event_type"], ["ts"])
            target = spark.createDataFrame(target.collect(), SCHEMA)
    got = sorted((tuple(r) for r in target.collect()), key=repr)
    assert got == expected
