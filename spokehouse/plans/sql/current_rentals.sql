-- uses: silver_rentals
SELECT * FROM silver_rentals
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY end_time DESC, start_time DESC, bike_id DESC, user_id DESC, station_start_id DESC, station_end_id DESC
) = 1
