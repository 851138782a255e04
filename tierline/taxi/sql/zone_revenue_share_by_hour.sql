-- Each pickup zone's rides, revenue and share of the revenue of its UTC pickup hour (batch silver rides).
WITH per_zone AS (
  SELECT
    date_trunc('hour', PickupTime AT TIME ZONE 'UTC') AS pickup_hour,
    PickupLocationId,
    count(*) AS rides,
    sum(TotalAmount) AS revenue
  FROM taxi_trips
  WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0 AND PickupTime IS NOT NULL
  GROUP BY 1, 2
)
SELECT pickup_hour, PickupLocationId, rides, revenue, revenue / sum(revenue) OVER (PARTITION BY pickup_hour) AS revenue_share
FROM per_zone
