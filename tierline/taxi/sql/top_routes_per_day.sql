-- Ten busiest routes per UTC pickup date, batch silver rides.
WITH counts AS (
  SELECT
    CAST(PickupTime AT TIME ZONE 'UTC' AS DATE) AS pickup_date,
    PickupLocationId,
    DropLocationId,
    count(*) AS rides
  FROM taxi_trips
  WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0 AND PickupTime IS NOT NULL
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_date
    ORDER BY rides DESC, PickupLocationId ASC NULLS LAST, DropLocationId ASC NULLS LAST) AS rn
  FROM counts
)
SELECT pickup_date, CAST(rn AS INTEGER) AS rank, PickupLocationId, DropLocationId, rides
FROM ranked
WHERE rn <= 10
