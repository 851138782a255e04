-- Pickups and amount per pickup zone per UTC clock hour, batch silver rides.
SELECT
  PickupLocationId,
  date_trunc('hour', PickupTime AT TIME ZONE 'UTC') AS pickup_hour,
  count(*) AS rides,
  sum(TotalAmount) AS amount
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0 AND PickupTime IS NOT NULL
GROUP BY 1, 2
