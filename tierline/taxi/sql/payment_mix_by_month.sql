-- Rides, amount and tips per payment type per UTC pickup month among valid raw rides.
SELECT
  CAST(year(PickupTime AT TIME ZONE 'UTC') AS INTEGER) AS PickupYear,
  CAST(month(PickupTime AT TIME ZONE 'UTC') AS INTEGER) AS PickupMonth,
  PaymentType,
  count(*) AS rides,
  sum(TotalAmount) AS amount,
  sum(TipAmount) AS tips
FROM taxi_trips
WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
GROUP BY 1, 2, 3
