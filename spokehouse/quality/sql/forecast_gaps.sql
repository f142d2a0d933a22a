-- uses: silver_weather, silver_rentals, silver_stations
WITH rides AS (
    SELECT city_id, date_trunc('hour', start_time) AS hour
    FROM silver_rentals JOIN (SELECT DISTINCT station_id, city_id FROM silver_stations) ON station_id = station_start_id
),
bounds AS (
    SELECT city_id, min(hour) - INTERVAL 1 HOUR AS opening, max(hour) + INTERVAL 1 HOUR AS closing FROM rides GROUP BY 1
),
fences AS (
    SELECT city_id, unnest([opening, closing]) AS hour FROM bounds
    UNION SELECT city_id, date_trunc('hour', date_time)
    FROM silver_weather JOIN bounds USING (city_id) WHERE date_time BETWEEN opening AND closing
),
gaps AS (
    SELECT
        city_id, hour + INTERVAL 1 HOUR AS first_hour,
        lead(hour) OVER (PARTITION BY city_id ORDER BY hour) - INTERVAL 1 HOUR AS last_hour
    FROM fences
)
SELECT g.*, date_diff('hour', first_hour, last_hour) + 1 AS missing_hours, count(r.hour) AS trips_missed
FROM gaps g LEFT JOIN rides r ON r.city_id = g.city_id AND r.hour BETWEEN first_hour AND last_hour
WHERE first_hour <= last_hour
GROUP BY ALL
