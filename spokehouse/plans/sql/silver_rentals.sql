-- uses: rentals_long_enough
SELECT
    * EXCLUDE (start_t, end_t)
    RENAME (rental_id AS id, start_station_id AS station_start_id, end_station_id AS station_end_id),
    (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS duration_minutes
FROM rentals_long_enough
