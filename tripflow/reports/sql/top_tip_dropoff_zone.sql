SELECT 'Quillmere' AS pickup_zone, zone_name AS dropoff_zone,
       max(tip_amount) FILTER (NOT isnan(tip_amount)) AS max_tip
FROM green_trips
JOIN taxi_zones ON locationid = dolocationid
WHERE pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone_name = 'Quillmere')
GROUP BY zone_name
ORDER BY max_tip DESC NULLS FIRST, dropoff_zone NULLS LAST
LIMIT 1
