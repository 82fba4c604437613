SELECT passenger_count, count(*) AS trips
FROM green_trips
WHERE passenger_count IN (2, 3) AND lpep_pickup_datetime::DATE = DATE '2019-01-01'
GROUP BY ALL
