-- uses: typed_lines
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       sr_flag, affiliated_base_number, file_month
FROM typed_lines
WHERE service = 'fhv' AND is_current AND year(file_month) = 2019
