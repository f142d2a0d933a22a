SELECT * FROM bike_rentals
QUALIFY row_number() OVER (
    PARTITION BY rental_id ORDER BY bike_id, user_id, start_station_id, end_station_id, start_t, end_t
) = 1
