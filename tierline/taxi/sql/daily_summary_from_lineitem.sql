-- Daily ride summary over rides derived from order lines.
WITH rides AS (
  SELECT
    CAST(l_orderkey + 1 AS INTEGER) AS RideId,
    CAST(l_shipdate AS TIMESTAMP) AS PickupTime,
    round(l_discount * 100) AS TripDistance,
    CASE l_partkey % 50 WHEN 0 THEN NULL WHEN 1 THEN -l_extendedprice ELSE l_extendedprice END AS TotalAmount
  FROM lineitem
)
SELECT
  CAST(year(PickupTime) AS INTEGER) AS PickupYear,
  CAST(month(PickupTime) AS INTEGER) AS PickupMonth,
  CAST(day(PickupTime) AS INTEGER) AS PickupDay,
  count(RideId) AS TotalRides,
  sum(TripDistance) AS TotalDistance,
  sum(CAST(TotalAmount AS DOUBLE)) AS TotalAmount
FROM rides
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
GROUP BY 1, 2, 3
