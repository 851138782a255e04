-- Daily gold over the silver of every landing day: for each day, the latest version of every ride landed by then.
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
), days AS (
  SELECT DISTINCT CAST(landed_at AS DATE) AS as_of FROM trip_deliveries
), states AS (
  SELECT as_of, typed.*, row_number() OVER (
      PARTITION BY as_of, RideId, VendorId
      ORDER BY landed_at DESC, PickupTime DESC NULLS LAST, DropTime DESC NULLS LAST,
               PickupLocationId DESC NULLS LAST, DropLocationId DESC NULLS LAST,
               TripDistance DESC NULLS LAST, TotalAmount DESC NULLS LAST) AS rn
  FROM days JOIN typed ON CAST(landed_at AS DATE) <= as_of
  WHERE TotalAmount > 0 AND TripDistance > 0
)
SELECT
  as_of,
  CAST(year(PickupTime) AS INTEGER) AS PickupYear,
  CAST(month(PickupTime) AS INTEGER) AS PickupMonth,
  CAST(day(PickupTime) AS INTEGER) AS PickupDay,
  count(RideId) AS TotalRides,
  sum(TripDistance) AS TotalDistance,
  sum(TotalAmount) AS TotalAmount
FROM states
WHERE rn = 1
GROUP BY ALL
