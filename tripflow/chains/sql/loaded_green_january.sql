-- uses: loaded_green
SELECT * FROM loaded_green WHERE file_month = DATE '2019-01-01'
