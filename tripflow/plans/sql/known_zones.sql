SELECT locationid, borough, zone_name FROM taxi_zones WHERE borough <> 'Unknown'
