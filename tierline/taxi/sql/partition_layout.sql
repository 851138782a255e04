-- Rows per partition value of the batch bronze (by vendor) and silver (by pickup zone) tables.
SELECT 'bronze' AS table_name, CAST(VendorId AS VARCHAR) AS partition_value, count(*) AS rows
FROM taxi_trips
GROUP BY 1, 2
UNION ALL
SELECT 'silver', CAST(PickupLocationId AS VARCHAR), count(*)
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
GROUP BY 1, 2
