-- Passed and failed raw rows per ride rule; NULL predicates fail.
WITH flags AS (
  SELECT
    coalesce(TotalAmount IS NOT NULL AND TotalAmount > 0, false) AS ok_amount,
    coalesce(TripDistance > 0, false) AS ok_distance,
    coalesce(RideId IS NOT NULL AND RideId > 0, false) AS ok_ride
  FROM taxi_trips
)
SELECT 'Valid_TotalAmount' AS rule, 'drop' AS action,
       count(*) FILTER (WHERE ok_amount) AS passed_rows, count(*) FILTER (WHERE NOT ok_amount) AS failed_rows
FROM flags
UNION ALL
SELECT 'Valid_TripDistance', 'drop',
       count(*) FILTER (WHERE ok_distance), count(*) FILTER (WHERE NOT ok_distance)
FROM flags
UNION ALL
SELECT 'Valid_RideId', 'fail',
       count(*) FILTER (WHERE ok_ride), count(*) FILTER (WHERE NOT ok_ride)
FROM flags
