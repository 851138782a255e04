-- Per delivered ride key: versions, valid versions, files, and the file of the version silver keeps.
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
), flagged AS (
  SELECT *, coalesce(TotalAmount > 0 AND TripDistance > 0, false) AS valid FROM typed
), counts AS (
  SELECT RideId, VendorId, count(*) AS versions, count(*) FILTER (WHERE valid) AS valid_versions,
         count(DISTINCT landing_file) AS files
  FROM flagged
  GROUP BY 1, 2
), winners AS (
  SELECT RideId, VendorId, landing_file AS winning_file
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RideId, VendorId
      ORDER BY landed_at DESC, PickupTime DESC NULLS LAST, DropTime DESC NULLS LAST,
               PickupLocationId DESC NULLS LAST, DropLocationId DESC NULLS LAST,
               TripDistance DESC NULLS LAST, TotalAmount DESC NULLS LAST, landing_file DESC) AS rn
    FROM flagged
    WHERE valid)
  WHERE rn = 1
)
SELECT c.RideId, c.VendorId, c.versions, c.valid_versions, c.files, w.winning_file
FROM counts c
LEFT JOIN winners w ON c.RideId IS NOT DISTINCT FROM w.RideId AND c.VendorId IS NOT DISTINCT FROM w.VendorId
