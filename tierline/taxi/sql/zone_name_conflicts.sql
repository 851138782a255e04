-- Zone names shared by several valid ids or differing only in case / surrounding white space.
WITH keyed AS (
  SELECT
    lower(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) AS zone_key,
    lower(regexp_replace(Borough, '^\s+|\s+$', '', 'g')) AS borough_key,
    LocationId, Zone, Borough
  FROM taxi_zones
  WHERE LocationId IS NOT NULL AND LocationId > 0
)
SELECT
  zone_key,
  borough_key,
  list_sort(list_distinct(list(LocationId))) AS location_ids,
  count(DISTINCT (Zone, Borough)) AS variants
FROM keyed
GROUP BY 1, 2
HAVING count(DISTINCT LocationId) > 1 OR count(DISTINCT (Zone, Borough)) > 1
