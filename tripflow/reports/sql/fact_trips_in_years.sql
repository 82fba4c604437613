-- uses: fact_trips
SELECT count(*) FILTER (year(pickup_datetime) BETWEEN 2019 AND 2020) AS trips FROM fact_trips
