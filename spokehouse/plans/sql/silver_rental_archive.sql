-- uses: archive_with_parsed_times
SELECT
    * EXCLUDE (start_t, end_t) RENAME (rental_id AS archive_id),
    (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS duration_minutes
FROM archive_with_parsed_times
WHERE epoch_us(end_time) - epoch_us(start_time) >= 120000000
