SELECT * EXCLUDE (file_month)
FROM yellow_trips
WHERE file_month IN (DATE '2019-02-01', DATE '2019-03-01')
