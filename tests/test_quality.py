import pytest

from tierline.operators.quality import (
    DROP,
    FAIL,
    Expectation,
    ExpectationFailed,
    drop_violations,
    enforce,
    expect,
    rule_metrics,
    violated_rule_names,
)

AMOUNT = Expectation("Valid_TotalAmount", "TotalAmount IS NOT NULL AND TotalAmount > 0", DROP)
DISTANCE = Expectation("Valid_TripDistance", "TripDistance > 0", DROP)
RIDE = Expectation("Valid_RideId", "RideId IS NOT NULL AND RideId > 0", FAIL)
RULES = (AMOUNT, DISTANCE, RIDE)

SCHEMA = "RideId int, TripDistance double, TotalAmount double"


def test_null_violates_and_every_rule_sees_every_row(spark):
    rows = [(1, 1.0, 5.0), (2, None, 5.0), (3, 0.0, None), (4, 2.0, -1.0), (5, 1.0, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.RideId for r in drop_violations(df, RULES).collect()) == [1, 5]
    m = {r.rule: (r.passed_rows, r.failed_rows, r.action) for r in rule_metrics(df, RULES).collect()}
    assert m == {
        "Valid_TotalAmount": (3, 2, "drop"),
        "Valid_TripDistance": (3, 2, "drop"),
        "Valid_RideId": (5, 0, "fail"),
    }


def test_fail_rule_names_itself_even_when_row_breaks_drop_rule(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (None, 1.0, -1.0)], SCHEMA)
    with pytest.raises(ExpectationFailed) as err:
        enforce(df, RULES)
    assert err.value.rule == "Valid_RideId"
    assert "Valid_RideId" in str(err.value)


def test_metrics_per_group(spark):
    df = spark.createDataFrame([("a", 1, 1.0, 1.0), ("a", 2, 0.0, 1.0), ("b", 3, 1.0, None)],
                               "f string, RideId int, TripDistance double, TotalAmount double")
    got = {(r.f, r.rule): (r.passed_rows, r.failed_rows) for r in rule_metrics(df, RULES, by=["f"]).collect()}
    assert got[("a", "Valid_TripDistance")] == (1, 1)
    assert got[("b", "Valid_TotalAmount")] == (0, 1)
    assert all(p + f == {"a": 2, "b": 1}[k[0]] for k, (p, f) in got.items())


def test_violated_rule_names_in_rule_order(spark):
    df = spark.createDataFrame([(1, 0.0, None), (2, 1.0, 1.0)], SCHEMA)
    got = [r[0] for r in df.select(violated_rule_names([AMOUNT, DISTANCE])).collect()]
    assert got == [["Valid_TotalAmount", "Valid_TripDistance"], []]


def test_guard_fires_although_drop_filters_could_skip_row_groups(spark, scratch):
    # One file whose only row breaks both a drop rule and the fail rule: a drop
    # predicate pushed into the scan could skip it, the guard must still see it.
    path = f"{scratch}/rides"
    spark.createDataFrame([(None, 1.0, -1.0)], SCHEMA).write.parquet(path)
    spark.createDataFrame([(7, 1.0, 3.0)], SCHEMA).write.mode("append").parquet(path)
    view, _ = expect(spark.read.parquet(path), RULES)
    with pytest.raises(Exception) as err:
        view.collect()
    assert "Valid_RideId" in str(err.value)


def test_expect_counts_rules_through_observation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 0.0, 5.0)], SCHEMA)
    view, obs = expect(df, RULES)
    assert view.count() == 1
    metrics = obs.get
    assert metrics["rows"] == 2 and metrics["Valid_TripDistance"] == 1 and metrics["Valid_RideId"] == 0
