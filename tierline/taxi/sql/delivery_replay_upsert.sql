-- Files applied one at a time in landing order: change rows, inserted and updated keys, silver size.
WITH typed AS (
  SELECT
    landing_file,
    landed_at,
    TRY_CAST(trim(RideId) AS INTEGER) AS RideId,
    TRY_CAST(trim(VendorId) AS INTEGER) AS VendorId,
    TRY_CAST(trim(PickupTime) AS TIMESTAMP) AS PickupTime,
    TRY_CAST(trim(DropTime) AS TIMESTAMP) AS DropTime,
    TRY_CAST(trim(PickupLocationId) AS INTEGER) AS PickupLocationId,
    TRY_CAST(trim(DropLocationId) AS INTEGER) AS DropLocationId,
    TRY_CAST(trim(TripDistance) AS DOUBLE) AS TripDistance,
    TRY_CAST(trim(TotalAmount) AS DOUBLE) AS TotalAmount
  FROM trip_deliveries
), valid AS (
  SELECT * FROM typed WHERE TotalAmount > 0 AND TripDistance > 0
), firsts AS (
  SELECT RideId, VendorId, min(landed_at) AS first_at FROM valid GROUP BY 1, 2
), key_files AS (
  SELECT DISTINCT RideId, VendorId, landing_file, landed_at FROM valid
), marked AS (
  SELECT k.landing_file, k.landed_at = f.first_at AS is_new
  FROM key_files k
  JOIN firsts f ON k.RideId IS NOT DISTINCT FROM f.RideId AND k.VendorId IS NOT DISTINCT FROM f.VendorId
), files AS (
  SELECT landing_file, min(landed_at) AS landed_at FROM trip_deliveries GROUP BY 1
), changes AS (
  SELECT landing_file, count(*) AS change_rows FROM valid GROUP BY 1
), kinds AS (
  SELECT landing_file, count(*) FILTER (WHERE is_new) AS inserted, count(*) FILTER (WHERE NOT is_new) AS updated
  FROM marked
  GROUP BY 1
)
SELECT
  f.landing_file,
  f.landed_at AT TIME ZONE 'UTC' AS landed_at,
  coalesce(c.change_rows, 0) AS change_rows,
  coalesce(k.inserted, 0) AS inserted,
  coalesce(k.updated, 0) AS updated,
  CAST(sum(coalesce(k.inserted, 0)) OVER (ORDER BY f.landed_at RANGE UNBOUNDED PRECEDING) AS BIGINT) AS silver_rows
FROM files f
LEFT JOIN changes c USING (landing_file)
LEFT JOIN kinds k USING (landing_file)
