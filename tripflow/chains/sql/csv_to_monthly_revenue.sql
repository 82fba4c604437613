-- uses: loaded_green as green_trips, loaded_yellow as yellow_trips, monthly_zone_revenue
SELECT * FROM monthly_zone_revenue
