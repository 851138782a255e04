-- The validated zone view: zone rows with a positive LocationId.
SELECT LocationId, Borough, Zone, service_zone
FROM taxi_zones
WHERE LocationId IS NOT NULL AND LocationId > 0
