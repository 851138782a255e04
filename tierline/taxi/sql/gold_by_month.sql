-- Monthly roll-up of the batch silver rides.
SELECT
  CAST(year(PickupTime AT TIME ZONE 'UTC') AS INTEGER) AS PickupYear,
  CAST(month(PickupTime AT TIME ZONE 'UTC') AS INTEGER) AS PickupMonth,
  count(RideId) AS TotalRides,
  sum(TripDistance) AS TotalDistance,
  sum(TotalAmount) AS TotalAmount
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
GROUP BY 1, 2
