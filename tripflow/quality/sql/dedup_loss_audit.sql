-- uses: ranked_records
WITH records AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (file_month, place))) AS whole,
           (dropoff_datetime, pickup_locationid, dropoff_locationid) AS trip
    FROM ranked_records
), kinds AS (
    SELECT service_type, pickup_datetime, total_amount,
           CASE
               WHEN place = 1 THEN 'survivor'
               WHEN whole IS NOT DISTINCT FROM first_value(whole) OVER same_key THEN 'copy'
               WHEN trip IS NOT DISTINCT FROM first_value(trip) OVER same_key THEN 'revision'
               ELSE 'other'
           END AS kind
    FROM records
    WINDOW same_key AS (PARTITION BY service_type, vendorid, pickup_datetime ORDER BY place)
)
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (kind = 'survivor') AS survivors,
       count(*) FILTER (kind = 'copy') AS exact_copies,
       count(*) FILTER (kind = 'revision') AS revisions,
       count(*) FILTER (kind = 'other') AS other_trips,
       coalesce(sum(total_amount) FILTER (kind = 'other'), 0) AS other_trips_amount
FROM kinds
GROUP BY ALL
