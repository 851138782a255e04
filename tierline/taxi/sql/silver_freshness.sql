-- Per pickup day: rides in silver, when the latest of them landed, and how many landed after the day.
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
), silver AS (
  SELECT * EXCLUDE (rn)
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RideId, VendorId
      ORDER BY landed_at DESC, PickupTime DESC NULLS LAST, DropTime DESC NULLS LAST,
               PickupLocationId DESC NULLS LAST, DropLocationId DESC NULLS LAST,
               TripDistance DESC NULLS LAST, TotalAmount DESC NULLS LAST) AS rn
    FROM typed
    WHERE TotalAmount > 0 AND TripDistance > 0)
  WHERE rn = 1
)
SELECT
  CAST(year(PickupTime) AS INTEGER) AS PickupYear,
  CAST(month(PickupTime) AS INTEGER) AS PickupMonth,
  CAST(day(PickupTime) AS INTEGER) AS PickupDay,
  count(*) AS rides,
  max(landed_at) AS latest_landed_at,
  CASE WHEN PickupDay IS NOT NULL
       THEN count(*) FILTER (landed_at >= date_trunc('day', PickupTime) + INTERVAL 1 DAY) END AS late_rides
FROM silver
GROUP BY 1, 2, 3
