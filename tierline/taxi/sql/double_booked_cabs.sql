-- Valid rides whose cab was on another ride at the same time, found by comparing all rides of a cab.
WITH rides AS (
    SELECT DISTINCT upper(regexp_replace(CabNumber, '^\s+|\s+$', '', 'g')) AS cab, RideId, PickupTime, DropTime
    FROM taxi_trips
    WHERE TotalAmount > 0 AND TripDistance > 0 AND RideId IS NOT NULL AND DropTime > PickupTime
)
SELECT a.cab, a.RideId, a.PickupTime, a.DropTime, count(*) AS clashes
FROM rides a
JOIN rides b ON a.cab = b.cab AND a.RideId <> b.RideId AND a.PickupTime < b.DropTime AND b.PickupTime < a.DropTime
WHERE a.cab <> ''
GROUP BY ALL
