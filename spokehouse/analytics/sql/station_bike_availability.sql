-- uses: silver_rentals, silver_bikes
WITH last_trips AS (
    SELECT activity_date, bike_id, end_time, station_end_id
    FROM (SELECT DISTINCT start_time::DATE AS activity_date FROM silver_rentals)
    JOIN silver_rentals ON start_time < activity_date
    QUALIFY row_number() OVER (
        PARTITION BY activity_date, bike_id ORDER BY start_time DESC, end_time DESC, station_end_id DESC NULLS LAST
    ) = 1
)
SELECT
    activity_date, station_id, bike_type,
    count(*) FILTER (stands) AS bikes_available, count(*) FILTER (NOT stands) AS departures
FROM (
    SELECT activity_date, station_end_id AS station_id, bike_id, true AS stands
    FROM last_trips WHERE end_time <= activity_date
    UNION ALL SELECT start_time::DATE, station_start_id, bike_id, false FROM silver_rentals
)
JOIN (SELECT DISTINCT bike_id, bike_type FROM silver_bikes) USING (bike_id)
WHERE station_id IS NOT NULL
GROUP BY ALL
