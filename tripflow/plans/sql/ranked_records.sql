-- Taxi records numbered from the lowest of each service, vendor and pickup time.
-- uses: exact_records
SELECT *,
       md5(concat(vendorid, '-', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S+00'))) AS tripid,
       CASE payment_type
           WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
       END AS payment_type_description,
       row_number() OVER (
           PARTITION BY service_type, vendorid, pickup_datetime
           ORDER BY dropoff_datetime, ratecodeid, pickup_locationid, dropoff_locationid,
                    store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount,
                    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
                    payment_type, congestion_surcharge, file_month
       ) AS place
FROM exact_records
