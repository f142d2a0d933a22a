-- uses: silver_rentals
SELECT
    bike_id, start_time AS taken_at, lag(end_time) OVER in_order AS left_at,
    lag(station_end_id) OVER in_order AS from_station_id, station_start_id AS to_station_id
FROM (SELECT DISTINCT * EXCLUDE (id, user_id) FROM silver_rentals WHERE bike_id IS NOT NULL)
WINDOW in_order AS (
    PARTITION BY bike_id ORDER BY start_time, end_time, station_start_id NULLS FIRST, station_end_id NULLS FIRST
)
QUALIFY from_station_id <> to_station_id AND left_at <= taken_at
