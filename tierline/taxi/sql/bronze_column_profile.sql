-- Per raw ride column: rows, NULLs, distinct non-NULL values, smallest and largest value as text.
SELECT 'RideId' AS column_name, count(*) AS rows, count(*) - count(RideId) AS null_count,
       count(DISTINCT RideId) AS distinct_count, CAST(min(RideId) AS VARCHAR) AS min_value, CAST(max(RideId) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'VendorId' AS column_name, count(*) AS rows, count(*) - count(VendorId) AS null_count,
       count(DISTINCT VendorId) AS distinct_count, CAST(min(VendorId) AS VARCHAR) AS min_value, CAST(max(VendorId) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'PickupTime' AS column_name, count(*) AS rows, count(*) - count(PickupTime) AS null_count,
       count(DISTINCT PickupTime) AS distinct_count, strftime(min(PickupTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(PickupTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM taxi_trips
UNION ALL
SELECT 'DropTime' AS column_name, count(*) AS rows, count(*) - count(DropTime) AS null_count,
       count(DISTINCT DropTime) AS distinct_count, strftime(min(DropTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(DropTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM taxi_trips
UNION ALL
SELECT 'PickupLocationId' AS column_name, count(*) AS rows, count(*) - count(PickupLocationId) AS null_count,
       count(DISTINCT PickupLocationId) AS distinct_count, CAST(min(PickupLocationId) AS VARCHAR) AS min_value, CAST(max(PickupLocationId) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'DropLocationId' AS column_name, count(*) AS rows, count(*) - count(DropLocationId) AS null_count,
       count(DISTINCT DropLocationId) AS distinct_count, CAST(min(DropLocationId) AS VARCHAR) AS min_value, CAST(max(DropLocationId) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'CabNumber' AS column_name, count(*) AS rows, count(*) - count(CabNumber) AS null_count,
       count(DISTINCT CabNumber) AS distinct_count, CAST(min(CabNumber) AS VARCHAR) AS min_value, CAST(max(CabNumber) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'DriverLicenseNumber' AS column_name, count(*) AS rows, count(*) - count(DriverLicenseNumber) AS null_count,
       count(DISTINCT DriverLicenseNumber) AS distinct_count, CAST(min(DriverLicenseNumber) AS VARCHAR) AS min_value, CAST(max(DriverLicenseNumber) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'PassengerCount' AS column_name, count(*) AS rows, count(*) - count(PassengerCount) AS null_count,
       count(DISTINCT PassengerCount) AS distinct_count, CAST(min(PassengerCount) AS VARCHAR) AS min_value, CAST(max(PassengerCount) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'TripDistance' AS column_name, count(*) AS rows, count(*) - count(TripDistance) AS null_count,
       count(DISTINCT TripDistance) AS distinct_count, CAST(min(TripDistance) AS VARCHAR) AS min_value, CAST(max(TripDistance) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'RatecodeId' AS column_name, count(*) AS rows, count(*) - count(RatecodeId) AS null_count,
       count(DISTINCT RatecodeId) AS distinct_count, CAST(min(RatecodeId) AS VARCHAR) AS min_value, CAST(max(RatecodeId) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'PaymentType' AS column_name, count(*) AS rows, count(*) - count(PaymentType) AS null_count,
       count(DISTINCT PaymentType) AS distinct_count, CAST(min(PaymentType) AS VARCHAR) AS min_value, CAST(max(PaymentType) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'TotalAmount' AS column_name, count(*) AS rows, count(*) - count(TotalAmount) AS null_count,
       count(DISTINCT TotalAmount) AS distinct_count, CAST(min(TotalAmount) AS VARCHAR) AS min_value, CAST(max(TotalAmount) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'FareAmount' AS column_name, count(*) AS rows, count(*) - count(FareAmount) AS null_count,
       count(DISTINCT FareAmount) AS distinct_count, CAST(min(FareAmount) AS VARCHAR) AS min_value, CAST(max(FareAmount) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'Extra' AS column_name, count(*) AS rows, count(*) - count(Extra) AS null_count,
       count(DISTINCT Extra) AS distinct_count, CAST(min(Extra) AS VARCHAR) AS min_value, CAST(max(Extra) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'MtaTax' AS column_name, count(*) AS rows, count(*) - count(MtaTax) AS null_count,
       count(DISTINCT MtaTax) AS distinct_count, CAST(min(MtaTax) AS VARCHAR) AS min_value, CAST(max(MtaTax) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'TipAmount' AS column_name, count(*) AS rows, count(*) - count(TipAmount) AS null_count,
       count(DISTINCT TipAmount) AS distinct_count, CAST(min(TipAmount) AS VARCHAR) AS min_value, CAST(max(TipAmount) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'TollsAmount' AS column_name, count(*) AS rows, count(*) - count(TollsAmount) AS null_count,
       count(DISTINCT TollsAmount) AS distinct_count, CAST(min(TollsAmount) AS VARCHAR) AS min_value, CAST(max(TollsAmount) AS VARCHAR) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'ImprovementSurcharge' AS column_name, count(*) AS rows, count(*) - count(ImprovementSurcharge) AS null_count,
       count(DISTINCT ImprovementSurcharge) AS distinct_count, CAST(min(ImprovementSurcharge) AS VARCHAR) AS min_value, CAST(max(ImprovementSurcharge) AS VARCHAR) AS max_value
FROM taxi_trips
