-- The staged trips of both taxi services.
-- uses: ranked_records
SELECT service_type, tripid, vendorid, ratecodeid, pickup_locationid, dropoff_locationid,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type, payment_type_description, congestion_surcharge, file_month
FROM ranked_records
WHERE place = 1
