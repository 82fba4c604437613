SELECT * FROM csv_files QUALIFY file_id = max(file_id) OVER (PARTITION BY service, file_month)
