-- The rows of the current yellow files.
-- uses: typed_lines
SELECT vendorid, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime,
       ratecodeid, pulocationid, dolocationid, store_and_fwd_flag, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type, congestion_surcharge, file_month
FROM typed_lines
WHERE service = 'yellow' AND is_current
