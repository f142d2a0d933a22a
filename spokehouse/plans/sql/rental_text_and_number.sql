SELECT start_t, rental_id FROM bike_rentals
