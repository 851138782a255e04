"""Each job over the source tables matches its reference SQL at scale 0.01."""

import pytest

from sqlcheck import SQL_DIR, assert_matches_sql
from tierline.taxi import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    df = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, (SQL_DIR / f"{name}.sql").read_text())


def test_odd_rows_fail_the_ride_id_rule(spark, data_root):
    odd = str(data_root / "odd")
    guard = jobs.ride_id_guard(spark, odd).first()
    assert guard.outcome == "fail" and guard.violations > 0
    with pytest.raises(Exception) as err:
        jobs.batch_rides_refresh(spark, odd)
    assert "Valid_RideId" in str(err.value)


@pytest.mark.parametrize("name", ["events_latest_by_key", "duplicate_rides_report", "zone_name_conflicts",
                                  "unparseable_delivery_values", "ride_version_summary", "late_deliveries_report",
                                  "delivery_parse_errors"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    odd = str(data_root / "odd")
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, (SQL_DIR / f"{name}.sql").read_text())
