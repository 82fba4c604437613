-- Each line that loads, with the typed columns of all services side by side.
-- uses: loaded_lines
SELECT * EXCLUDE (f),
       coalesce(f['lpep_pickup_datetime'], f['tpep_pickup_datetime'],
                f['pickup_datetime'])::TIMESTAMP AS pickup_datetime,
       coalesce(f['lpep_dropoff_datetime'], f['tpep_dropoff_datetime'],
                f['dropoff_datetime'])::TIMESTAMP AS dropoff_datetime,
       f['pulocationid']::BIGINT AS pulocationid,
       f['dolocationid']::BIGINT AS dolocationid,
       f['vendorid']::BIGINT AS vendorid,
       f['ratecodeid']::BIGINT AS ratecodeid,
       f['store_and_fwd_flag'] AS store_and_fwd_flag,
       f['passenger_count']::BIGINT AS passenger_count,
       f['trip_distance']::DOUBLE AS trip_distance,
       f['trip_type']::BIGINT AS trip_type,
       f['fare_amount']::DOUBLE AS fare_amount,
       f['extra']::DOUBLE AS extra,
       f['mta_tax']::DOUBLE AS mta_tax,
       f['tip_amount']::DOUBLE AS tip_amount,
       f['tolls_amount']::DOUBLE AS tolls_amount,
       f['improvement_surcharge']::DOUBLE AS improvement_surcharge,
       f['total_amount']::DOUBLE AS total_amount,
       f['payment_type']::BIGINT AS payment_type,
       f['congestion_surcharge']::DOUBLE AS congestion_surcharge,
       f['dispatching_base_num'] AS dispatching_base_num,
       f['sr_flag']::BIGINT AS sr_flag,
       f['affiliated_base_number'] AS affiliated_base_number
FROM loaded_lines
