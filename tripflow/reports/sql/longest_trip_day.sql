SELECT lpep_pickup_datetime::DATE AS pickup_date,
       max(trip_distance) FILTER (NOT isnan(trip_distance)) AS max_distance
FROM green_trips
GROUP BY ALL
ORDER BY max_distance DESC NULLS FIRST, pickup_date NULLS LAST
LIMIT 1
