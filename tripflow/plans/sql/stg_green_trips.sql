-- uses: staged_trips
SELECT * EXCLUDE (service_type, file_month) FROM staged_trips WHERE service_type = 'Green'
