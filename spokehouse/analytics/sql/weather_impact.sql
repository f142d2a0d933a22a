-- uses: city_trips, usable_forecasts
WITH forecast_hours AS (
    SELECT
        city_id, date_trunc('hour', date_time) AS clock_hour,
        floor(max(temperature_celsius) / 5) * 5 AS temperature_band, max(precipitation_mm) > 0 AS rainy
    FROM usable_forecasts
    GROUP BY 1, 2
)
SELECT
    h.city_id, temperature_band, rainy, count(DISTINCT clock_hour) AS hours, count(start_time) AS trips,
    count(start_time) / count(DISTINCT clock_hour) AS trips_per_hour, avg(duration_minutes) AS mean_minutes
FROM forecast_hours h
LEFT JOIN city_trips t ON t.city_id = h.city_id AND date_trunc('hour', start_time) = clock_hour
GROUP BY ALL
