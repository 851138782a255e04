from datetime import datetime

from tierline.taxi.reviews import fare_outliers_by_zone, silver_freshness


def test_fares_outside_the_band_of_their_group(spark):
    rows = [(i, 1, datetime(2024, 1, 1), zone, 2024, month, 2.0, 2.0 * i) for zone, month in ((7, 1), (None, None)) for i in range(1, 201)]
    rows += [(i, 1, datetime(2024, 1, 1), 8, 2024, 1, 1.0, float(i)) for i in range(1, 51)]  # too few to have outliers
    silver = spark.createDataFrame(
        rows, "RideId int, VendorId int, PickupTime timestamp, PickupLocationId int, PickupYear int, PickupMonth int, TripDistance double, TotalAmount double"
    )
    found = fare_outliers_by_zone(silver).collect()
    # Of the values 1 to 200, 2 are at most 2 and 198 are at most 198
    assert {(r.PickupLocationId, r.amount_per_mile, r.p01, r.p99) for r in found} == {(z, v, 2.0, 198.0) for z in (7, None) for v in (1.0, 199.0, 200.0)}


def test_late_rides_are_those_landed_after_their_day(spark):
    day = (2024, 1, 31)
    rows = [(*day, datetime(2024, 1, 31, 23, 59)), (*day, datetime(2024, 2, 1)), (*day, datetime(2024, 3, 1)), (None, None, None, datetime(2024, 1, 5))]
    silver = spark.createDataFrame(rows, "PickupYear int, PickupMonth int, PickupDay int, LandedAt timestamp")
    found = {r.PickupDay: (r.rides, r.latest_landed_at, r.late_rides) for r in silver_freshness(silver).collect()}
    assert found == {31: (3, datetime(2024, 3, 1), 2), None: (1, datetime(2024, 1, 5), None)}
