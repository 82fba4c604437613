-- uses: raw_trips, declared_columns
WITH filled AS (
    SELECT service, file_month, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (service, file_month)))
    FROM raw_trips
    GROUP BY service, file_month
)
SELECT service, file_month, name AS column_name, data_type, row_count, row_count - n AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (service, file_month, row_count)) INTO NAME name VALUE n)
JOIN declared_columns USING (service, name)
