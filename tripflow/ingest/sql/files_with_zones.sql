-- The delivered files, and the zone lookup as one more.
SELECT file_id, service, file_month, header_line FROM main.csv_files
UNION ALL
SELECT coalesce(max(file_id), 0) + 1000, 'taxi_zones', NULL,
       'locationid,borough,zone_name,service_zone'
FROM main.csv_files
