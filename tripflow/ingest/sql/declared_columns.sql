-- The columns of each service's trips table.
SELECT service, column_name AS name,
       replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz')
           AS data_type
FROM (
    SELECT 'green' AS service, * FROM (DESCRIBE main.green_trips)
    UNION ALL SELECT 'yellow', * FROM (DESCRIBE main.yellow_trips)
    UNION ALL SELECT 'fhv', * FROM (DESCRIBE main.fhv_trips)
)
WHERE column_name <> 'file_month'
