-- uses: silver_rentals
WITH moves AS (
    SELECT station_start_id AS station_id, start_time AS moment, -1 AS step FROM silver_rentals
    UNION ALL SELECT station_end_id, end_time, 1 FROM silver_rentals
)
SELECT
    station_id, moment::DATE AS activity_date,
    count(*) FILTER (step < 0) AS departures, count(*) FILTER (step > 0) AS arrivals,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (SELECT *, sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM moves)
WHERE station_id IS NOT NULL
GROUP BY ALL
