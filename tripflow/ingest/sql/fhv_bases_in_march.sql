SELECT DISTINCT affiliated_base_number
FROM fhv_trips
WHERE strftime(pickup_datetime, '%Y-%m') = '2019-03'
