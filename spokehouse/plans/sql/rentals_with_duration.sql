-- uses: rentals_with_parsed_times
SELECT *, greatest((epoch_us(end_time) - epoch_us(start_time)) / 6e7, 0) AS duration_minutes
FROM rentals_with_parsed_times
