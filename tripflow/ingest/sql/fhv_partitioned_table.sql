SELECT * EXCLUDE (file_month), pickup_datetime::DATE AS pickup_date
FROM fhv_trips
WHERE year(file_month) = 2019
