-- uses: raw_trips
SELECT service, file_month,
       count(*) AS rows_before,
       count(*) FILTER (passenger_count = 0) AS zeros_before,
       count(*) FILTER (passenger_count IS NULL) AS nulls_before,
       rows_before - zeros_before AS rows_after_drop,
       0::BIGINT AS zeros_after_drop,
       0::BIGINT AS nulls_after_fill,
       zeros_before + nulls_before AS zeros_after_fill
FROM raw_trips
WHERE service <> 'fhv'
GROUP BY service, file_month
