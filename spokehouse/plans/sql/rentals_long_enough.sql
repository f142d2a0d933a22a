-- uses: rentals_with_parsed_times
SELECT * FROM rentals_with_parsed_times WHERE epoch_us(end_time) - epoch_us(start_time) >= 120000000
