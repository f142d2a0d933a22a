-- uses: silver_rentals
SELECT
    station_start_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS departures, avg(duration_minutes) AS mean_minutes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM silver_rentals
)
WHERE station_start_id IS NOT NULL
GROUP BY ALL
