SELECT * EXCLUDE (file_month) REPLACE (coalesce(passenger_count, 0) AS passenger_count)
FROM yellow_trips
WHERE file_month = DATE '2021-01-01'
