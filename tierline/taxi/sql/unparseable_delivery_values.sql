-- Per typed delivery field: values unparseable even after trimming, and values parseable only after trimming.
WITH cells AS (
  SELECT u.column_name, u.raw_value, t.type_name
  FROM trip_deliveries
  UNPIVOT (raw_value FOR column_name IN (
    RideId, VendorId, PickupTime, DropTime, PickupLocationId, DropLocationId, PassengerCount, TripDistance,
    RateCodeId, PaymentType, TotalAmount, FareAmount, Extra, MtaTax, TipAmount, TollsAmount, ImprovementSurcharge)) u
  JOIN (VALUES
    ('RideId', 'INT'), ('VendorId', 'INT'), ('PickupTime', 'TIMESTAMP'), ('DropTime', 'TIMESTAMP'),
    ('PickupLocationId', 'INT'), ('DropLocationId', 'INT'), ('PassengerCount', 'INT'), ('TripDistance', 'DOUBLE'),
    ('RateCodeId', 'INT'), ('PaymentType', 'INT'), ('TotalAmount', 'DOUBLE'), ('FareAmount', 'DOUBLE'),
    ('Extra', 'DOUBLE'), ('MtaTax', 'DOUBLE'), ('TipAmount', 'DOUBLE'), ('TollsAmount', 'DOUBLE'),
    ('ImprovementSurcharge', 'DOUBLE')) t(column_name, type_name) USING (column_name)
), checked AS (
  SELECT column_name,
    CASE type_name
      WHEN 'INT' THEN TRY_CAST(trim(raw_value) AS INTEGER) IS NOT NULL
      WHEN 'DOUBLE' THEN TRY_CAST(trim(raw_value) AS DOUBLE) IS NOT NULL
      ELSE TRY_CAST(trim(raw_value) AS TIMESTAMP) IS NOT NULL END AS trimmed_ok,
    CASE type_name
      WHEN 'INT' THEN TRY_CAST(raw_value AS INTEGER) IS NOT NULL AND raw_value = trim(raw_value)
      WHEN 'DOUBLE' THEN TRY_CAST(raw_value AS DOUBLE) IS NOT NULL AND raw_value = trim(raw_value)
      ELSE TRY_CAST(raw_value AS TIMESTAMP) IS NOT NULL AND raw_value = trim(raw_value) END AS exact_ok,
    trim(raw_value) = '' AS blank
  FROM cells
)
SELECT
  t.column_name,
  count(*) FILTER (WHERE NOT blank AND NOT trimmed_ok) AS bad_values,
  count(*) FILTER (WHERE trimmed_ok AND NOT exact_ok) AS padded_values
FROM (VALUES ('RideId'), ('VendorId'), ('PickupTime'), ('DropTime'), ('PickupLocationId'), ('DropLocationId'),
  ('PassengerCount'), ('TripDistance'), ('RateCodeId'), ('PaymentType'), ('TotalAmount'), ('FareAmount'),
  ('Extra'), ('MtaTax'), ('TipAmount'), ('TollsAmount'), ('ImprovementSurcharge')) t(column_name)
LEFT JOIN checked c USING (column_name)
GROUP BY t.column_name
