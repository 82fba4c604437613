-- uses: loaded_yellow
SELECT * EXCLUDE (file_month) FROM loaded_yellow WHERE file_month = DATE '2021-01-01'
