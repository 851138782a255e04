-- Passed and dropped zone rows of the LocationId rule.
SELECT
  'Valid_LocationId' AS rule,
  'drop' AS action,
  count(*) FILTER (WHERE coalesce(LocationId IS NOT NULL AND LocationId > 0, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(LocationId IS NOT NULL AND LocationId > 0, false)) AS failed_rows
FROM taxi_zones
