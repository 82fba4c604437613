SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) RENAME (zone_name AS zone)
FROM taxi_zones
