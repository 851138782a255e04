-- Per cab and UTC pickup date among valid raw rides.
SELECT
  CabNumber,
  CAST(PickupTime AT TIME ZONE 'UTC' AS DATE) AS pickup_date,
  count(*) AS rides,
  sum(TripDistance) AS distance,
  sum(TotalAmount) AS amount,
  min(PickupTime) AT TIME ZONE 'UTC' AS first_pickup,
  max(PickupTime) AT TIME ZONE 'UTC' AS last_pickup
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
  AND PickupTime IS NOT NULL AND CabNumber IS NOT NULL
GROUP BY 1, 2
