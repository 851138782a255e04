-- Ride keys occurring more than once among raw rides, with distinct versions (all columns, NULLs equal).
WITH versions AS (
  SELECT RideId, VendorId, count(*) AS n
  FROM taxi_trips
  GROUP BY RideId, VendorId, PickupTime, DropTime, PickupLocationId, DropLocationId, CabNumber,
           DriverLicenseNumber, PassengerCount, TripDistance, RatecodeId, PaymentType, TotalAmount,
           FareAmount, Extra, MtaTax, TipAmount, TollsAmount, ImprovementSurcharge
)
SELECT
  RideId,
  VendorId,
  CAST(sum(n) AS BIGINT) AS rows,
  count(*) AS distinct_versions,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM versions
GROUP BY RideId, VendorId
HAVING sum(n) > 1
