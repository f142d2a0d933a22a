-- uses: city_trips
SELECT *, trips / sum(trips) OVER (PARTITION BY city_id) AS city_share
FROM (
    SELECT
        city_id, isodow(start_time)::INT AS iso_weekday, hour(start_time)::INT AS start_hour,
        count(*) AS trips, avg(duration_minutes) AS mean_minutes
    FROM city_trips
    GROUP BY ALL
)
