-- uses: city_trips, usable_forecasts, silver_campaigns
WITH riding AS (SELECT city_id, start_time::DATE AS rental_date, count(*) AS trips FROM city_trips GROUP BY ALL),
weather AS (
    SELECT
        city_id, date_time::DATE AS rental_date,
        avg(temperature_celsius) AS mean_temperature, avg(precipitation_mm) AS mean_precipitation
    FROM usable_forecasts
    GROUP BY ALL
)
SELECT
    * REPLACE (ifnull(trips, 0) AS trips), isodow(rental_date) >= 6 AS is_weekend,
    EXISTS (FROM silver_campaigns WHERE rental_date BETWEEN start_date AND end_date) AS in_campaign
FROM (FROM riding FULL JOIN weather USING (city_id, rental_date))
