-- uses: timed_trips
SELECT service_type, vendorid, pickup_datetime,
       coalesce(duration NOT BETWEEN 1 AND 21600, true) AS bad_duration,
       coalesce(trip_distance <= 0 OR trip_distance > 200, true) AS bad_distance,
       coalesce(duration > 0 AND trip_distance * 3600 > 80 * duration, false) AS too_fast,
       coalesce(total_amount < 0, true) AS bad_total
FROM timed_trips
WHERE bad_duration OR bad_distance OR too_fast OR bad_total
