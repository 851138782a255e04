-- Every delivered value that does not parse as its declared type, even after trimming.
WITH cells AS (
  SELECT landing_file, line_no, u.column_name, u.raw_value, t.type_name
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
)
SELECT landing_file, line_no, column_name, raw_value
FROM cells
WHERE trim(raw_value) <> ''
  AND CASE type_name
        WHEN 'INT' THEN TRY_CAST(trim(raw_value) AS INTEGER) IS NULL
        WHEN 'DOUBLE' THEN TRY_CAST(trim(raw_value) AS DOUBLE) IS NULL
        ELSE TRY_CAST(trim(raw_value) AS TIMESTAMP) IS NULL END
