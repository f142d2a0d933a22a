-- uses: silver_rentals
SELECT
    bike_id, max(end_time) AS last_seen,
    first(station_end_id ORDER BY end_time DESC, station_end_id DESC) AS station_id,
    count(*) AS trips, sum(duration_minutes) AS minutes_used
FROM silver_rentals
WHERE bike_id IS NOT NULL
GROUP BY ALL
