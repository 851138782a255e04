-- Verdict of the ride-id fail rule over every raw row.
SELECT
  'Valid_RideId' AS rule,
  count(*) FILTER (WHERE NOT coalesce(RideId IS NOT NULL AND RideId > 0, false)) AS violations,
  CASE WHEN count(*) FILTER (WHERE NOT coalesce(RideId IS NOT NULL AND RideId > 0, false)) > 0
       THEN 'fail' ELSE 'pass' END AS outcome
FROM taxi_trips
