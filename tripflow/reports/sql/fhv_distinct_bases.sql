SELECT DISTINCT affiliated_base_number FROM fhv_trips
