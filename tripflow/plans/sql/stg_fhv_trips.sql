SELECT md5(concat(dispatching_base_num, '-', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S+00')))
           AS tripid,
       dispatching_base_num, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       affiliated_base_number AS affiliated_base_num, pickup_datetime, dropoff_datetime, sr_flag
FROM fhv_trips
