-- uses: fact_trips
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       count(*) FILTER (payment_type = 3) AS no_charge_trips,
       count(*) FILTER (payment_type = 4) AS dispute_trips,
       count(*) FILTER (payment_type = 5) AS unknown_trips,
       count(*) FILTER (payment_type = 6) AS voided_trips,
       count(*) FILTER (payment_type_description IS NULL) AS other_trips,
       sum(tip_amount) FILTER (payment_type = 1 AND fare_amount > 0)
           / sum(fare_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount NOT NULL)
           AS card_tip_rate
FROM fact_trips
GROUP BY ALL
