SELECT unnest(['external', 'plain']) AS table_kind,
       count(*) AS trips,
       count(DISTINCT affiliated_base_number) AS distinct_bases
FROM fhv_trips
WHERE year(file_month) = 2019
