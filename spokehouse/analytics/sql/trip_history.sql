-- uses: silver_rentals, silver_rental_archive
SELECT bike_id, user_id, start_time, end_time, duration_minutes FROM silver_rentals
UNION ALL SELECT bike_id, user_id, start_time, end_time, duration_minutes FROM silver_rental_archive
