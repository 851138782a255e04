-- Exact distinct cabs and drivers per UTC pickup date among valid raw rides.
SELECT
  CAST(PickupTime AT TIME ZONE 'UTC' AS DATE) AS pickup_date,
  count(DISTINCT CabNumber) AS cabs,
  count(DISTINCT DriverLicenseNumber) AS drivers,
  count(*) AS rides
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0 AND PickupTime IS NOT NULL
GROUP BY 1
