-- uses: raw_trips
SELECT service, file_month,
       date_diff('month', date_trunc('month', pickup), file_month)::INTEGER AS months_late,
       count(*) AS trips,
       trips / sum(trips) OVER (PARTITION BY service, file_month) AS file_share
FROM raw_trips
GROUP BY service, file_month, months_late
