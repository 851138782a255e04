-- The route summary of every landing day, compared with that of the landing day before.
WITH typed AS (
  SELECT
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
  SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS following
  FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS as_of FROM trip_deliveries)
), states AS (
  SELECT as_of, following, typed.*, row_number() OVER (
      PARTITION BY as_of, RideId, VendorId
      ORDER BY landed_at DESC, PickupTime DESC NULLS LAST, DropTime DESC NULLS LAST,
               PickupLocationId DESC NULLS LAST, DropLocationId DESC NULLS LAST,
               TripDistance DESC NULLS LAST, TotalAmount DESC NULLS LAST) AS rn
  FROM days JOIN typed ON CAST(landed_at AS DATE) <= as_of
  WHERE TotalAmount > 0 AND TripDistance > 0
), gold AS (
  SELECT as_of, following, PickupLocationId AS p, DropLocationId AS d, count(RideId) AS rides,
    sum(CAST(TripDistance AS DECIMAL(28, 10))) AS distance, sum(CAST(TotalAmount AS DECIMAL(28, 10))) AS amount
  FROM states
  WHERE rn = 1
  GROUP BY ALL
), old AS (
  SELECT * FROM gold WHERE following IS NOT NULL
)
SELECT
  coalesce(new.as_of, old.following) AS as_of,
  coalesce(new.p, old.p) AS PickupLocationId,
  coalesce(new.d, old.d) AS DropLocationId,
  CASE WHEN old.rides IS NULL THEN 'insert' WHEN new.rides IS NULL THEN 'delete' ELSE 'update' END AS change,
  new.rides AS TotalRides,
  CAST(new.distance AS DOUBLE) AS TotalDistance,
  CAST(new.amount AS DOUBLE) AS TotalAmount
FROM gold AS new
FULL JOIN old ON new.as_of = old.following AND new.p IS NOT DISTINCT FROM old.p AND new.d IS NOT DISTINCT FROM old.d
WHERE (new.rides, new.distance, new.amount) IS DISTINCT FROM (old.rides, old.distance, old.amount)
