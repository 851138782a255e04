-- Per delivered file: lines picked up before the latest pickup of strictly earlier files.
WITH lines AS (
  SELECT landing_file, landed_at, TRY_CAST(trim(PickupTime) AS TIMESTAMP) AS pickup
  FROM trip_deliveries
), files AS (
  SELECT landing_file, landed_at, count(*) AS lines,
         count(*) FILTER (WHERE pickup IS NULL) AS null_pickup_lines,
         min(pickup) AS min_pickup, max(pickup) AS max_pickup
  FROM lines
  GROUP BY 1, 2
), marks AS (
  SELECT f.*, (SELECT max(g.max_pickup) FROM files g WHERE g.landed_at < f.landed_at) AS watermark
  FROM files f
)
SELECT
  m.landing_file,
  m.landed_at AT TIME ZONE 'UTC' AS landed_at,
  m.lines,
  (SELECT count(*) FROM lines l WHERE l.landing_file = m.landing_file AND l.pickup < m.watermark) AS late_lines,
  m.null_pickup_lines,
  m.watermark,
  m.min_pickup,
  m.max_pickup
FROM marks m
