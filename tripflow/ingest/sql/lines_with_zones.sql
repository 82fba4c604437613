-- The delivered lines, and those of the zone lookup with its text quoted.
SELECT line_id, file_id, line_text FROM main.csv_lines
UNION ALL
SELECT NULL, (SELECT file_id FROM csv_files WHERE service = 'taxi_zones'),
       unnest(regexp_split_to_array(
           concat(locationid, ',', '"' || replace(borough, '"', '""') || '"',
                  ',', '"' || replace(zone_name, '"', '""') || '"',
                  ',', '"' || replace(service_zone, '"', '""') || '"'),
           '[\r\n]'))
FROM taxi_zones
