SELECT count(*) FILTER (lpep_pickup_datetime::DATE = DATE '2019-01-15') AS trips FROM green_trips
