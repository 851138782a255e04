-- Every delivered correction that changed a ride's zone, distance or amount: values before and after.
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
), per_file AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RideId, VendorId, landing_file
      ORDER BY PickupTime DESC NULLS LAST, DropTime DESC NULLS LAST, PickupLocationId DESC NULLS LAST,
               DropLocationId DESC NULLS LAST, TripDistance DESC NULLS LAST, TotalAmount DESC NULLS LAST) AS rn
    FROM typed
    WHERE TotalAmount > 0 AND TripDistance > 0)
  WHERE rn = 1
), paired AS (
  SELECT
    RideId, VendorId, landing_file, landed_at,
    lag(PickupLocationId) OVER w AS before_PickupLocationId,
    lag(TripDistance) OVER w AS before_TripDistance,
    lag(TotalAmount) OVER w AS before_TotalAmount,
    PickupLocationId AS after_PickupLocationId,
    TripDistance AS after_TripDistance,
    TotalAmount AS after_TotalAmount,
    lag(landing_file) OVER w AS previous_file
  FROM per_file
  WINDOW w AS (PARTITION BY RideId, VendorId ORDER BY landed_at, PickupTime NULLS FIRST, DropTime NULLS FIRST,
               PickupLocationId NULLS FIRST, DropLocationId NULLS FIRST, TripDistance NULLS FIRST,
               TotalAmount NULLS FIRST, landing_file)
)
SELECT RideId, VendorId, landing_file, landed_at AT TIME ZONE 'UTC' AS landed_at,
       before_PickupLocationId, before_TripDistance, before_TotalAmount,
       after_PickupLocationId, after_TripDistance, after_TotalAmount
FROM paired
WHERE previous_file IS NOT NULL
  AND (before_PickupLocationId IS DISTINCT FROM after_PickupLocationId
       OR before_TripDistance IS DISTINCT FROM after_TripDistance
       OR before_TotalAmount IS DISTINCT FROM after_TotalAmount)
