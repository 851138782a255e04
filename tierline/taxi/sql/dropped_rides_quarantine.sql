-- Raw rides removed by the drop rules, with the rules each broke.
WITH flagged AS (
  SELECT
    RideId, VendorId, PickupTime AT TIME ZONE 'UTC' AS PickupTime, PickupLocationId, TripDistance, TotalAmount,
    list_filter(
      [CASE WHEN NOT coalesce(TotalAmount IS NOT NULL AND TotalAmount > 0, false) THEN 'Valid_TotalAmount' END,
       CASE WHEN NOT coalesce(TripDistance > 0, false) THEN 'Valid_TripDistance' END],
      lambda x: x IS NOT NULL) AS failed_rules
  FROM taxi_trips
)
SELECT * FROM flagged WHERE len(failed_rules) > 0
