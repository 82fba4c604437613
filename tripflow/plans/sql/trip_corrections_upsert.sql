-- uses: taxi_records
SELECT service_type, vendorid, pickup_datetime, dropoff_datetime,
       pickup_locationid AS pulocationid, dropoff_locationid AS dolocationid,
       passenger_count, fare_amount, total_amount,
       min(file_month) OVER trip AS first_file_month,
       max(file_month) OVER trip AS last_file_month,
       count(DISTINCT file_month) OVER trip AS versions
FROM taxi_records
WINDOW trip AS (PARTITION BY service_type, vendorid, pickup_datetime)
QUALIFY row_number() OVER (
    PARTITION BY service_type, vendorid, pickup_datetime
    ORDER BY file_month DESC, dropoff_datetime, ratecodeid, pickup_locationid, dropoff_locationid,
             store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
             mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
) = 1
