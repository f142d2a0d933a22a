-- uses: silver_rentals, silver_maintenance
WITH visits AS (
    SELECT
        bike_id, maintenance_date, count(*) AS reports,
        lag(maintenance_date) OVER (PARTITION BY bike_id ORDER BY maintenance_date) AS previous_date
    FROM silver_maintenance
    WHERE maintenance_date IS NOT NULL
    GROUP BY bike_id, maintenance_date
)
SELECT v.*, count(start_time) AS trips, ifnull(sum(duration_minutes), 0) AS minutes_used
FROM visits v
LEFT JOIN silver_rentals t
    ON t.bike_id = v.bike_id AND start_time::DATE <= maintenance_date
    AND start_time::DATE > ifnull(previous_date, '-infinity')
GROUP BY ALL
