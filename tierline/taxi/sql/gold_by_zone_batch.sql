-- Zone and borough summary of the batch silver rides joined to valid zones.
SELECT
  z.Zone,
  z.Borough,
  count(t.RideId) AS TotalRides,
  sum(t.TripDistance) AS TotalDistance,
  sum(t.TotalAmount) AS TotalAmount
FROM taxi_trips t
JOIN taxi_zones z ON t.PickupLocationId = z.LocationId
WHERE t.TotalAmount IS NOT NULL AND t.TotalAmount > 0 AND t.TripDistance > 0
  AND z.LocationId IS NOT NULL AND z.LocationId > 0
GROUP BY 1, 2
