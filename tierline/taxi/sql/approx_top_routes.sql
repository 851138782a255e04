-- Twenty busiest routes over all batch silver rides, with their ride counts.
WITH counts AS (
  SELECT PickupLocationId, DropLocationId, count(*) AS rides_est
  FROM taxi_trips
  WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY rides_est DESC, PickupLocationId ASC NULLS LAST, DropLocationId ASC NULLS LAST) AS rn
  FROM counts
)
SELECT CAST(rn AS INTEGER) AS rank, PickupLocationId, DropLocationId, rides_est
FROM ranked
WHERE rn <= 20
