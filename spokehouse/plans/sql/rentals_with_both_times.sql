SELECT * FROM bike_rentals WHERE start_t IS NOT NULL AND end_t IS NOT NULL
