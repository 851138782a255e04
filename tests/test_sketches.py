"""Approximate reports stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from tierline.functions.dates import minutes_between
from tierline.taxi import jobs


def test_distinct_estimates_within_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact = jobs.distinct_cabs_by_day(spark, data_dir)
    est = jobs.approx_distinct_cabs_by_day(spark, data_dir)
    rows = est.join(exact, "pickup_date").collect()
    assert len(rows) == exact.count()
    for col, est_col in (("cabs", "cabs_est"), ("drivers", "drivers_est")):
        errors = [abs(r[est_col] - r[col]) / r[col] for r in rows]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.rides == r["rides"] for r in rows)


def test_trailing_estimates_within_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    valid = jobs._raw(spark, data_dir).where("TotalAmount > 0 and TripDistance > 0 and PickupTime is not null")
    days = {}
    for r in valid.select(F.to_date("PickupTime").alias("day"), "CabNumber", "DriverLicenseNumber").collect():
        days.setdefault(r.day, []).append(r)
    rows = jobs.active_cabs_by_trailing_period(spark, data_dir).collect()
    assert {(r.pickup_date, r.days) for r in rows} == {(d, n) for d in days for n in (7, 28)}
    errors = []
    for r in rows:
        rides = [x for d, some in days.items() if 0 <= (r.pickup_date - d).days < r.days for x in some]
        assert r.rides == len(rides)
        for estimate, column in ((r.cabs_est, "CabNumber"), (r.drivers_est, "DriverLicenseNumber")):
            exact = len({x[column] for x in rides} - {None})
            errors.append(abs(estimate - exact) / max(exact, 1))
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_rank_within_one_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = {r.PickupLocationId: r for r in jobs.trip_duration_quantiles_by_zone(spark, data_dir).collect()}
    silver = jobs._silver(spark, data_dir).where(F.col("PickupTime").isNotNull() & F.col("DropTime").isNotNull())
    values = {}
    for r in silver.select("PickupLocationId", minutes_between("PickupTime", "DropTime").alias("m")).collect():
        values.setdefault(r.PickupLocationId, []).append(r.m)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[zone].rides == n
        for p, q in ((0.5, got[zone].p50_min), (0.9, got[zone].p90_min)):
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (zone, p)


def test_amount_quartiles_rank_within_one_percent(spark, data_root):
    from tierline.taxi import deliveries as D
    from tierline.taxi import reports as R

    data_dir = str(data_root / "sf0.01")
    silver = D.backfill_silver(spark.read.parquet(f"{data_dir}/trip_deliveries.parquet"))
    got = {(r.PickupYear, r.PickupMonth, r.PickupDay): r for r in R.amount_quantiles_by_day(silver).collect()}
    values = {}
    for r in silver.select("PickupYear", "PickupMonth", "PickupDay", "TotalAmount").collect():
        values.setdefault((r.PickupYear, r.PickupMonth, r.PickupDay), []).append(r.TotalAmount)
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].rides == n and got[day].p25 <= got[day].p50 <= got[day].p75
        for p, q in ((0.25, got[day].p25), (0.5, got[day].p50), (0.75, got[day].p75)):
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (day, p)
