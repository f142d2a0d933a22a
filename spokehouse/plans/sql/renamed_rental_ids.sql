SELECT rental_id AS id, start_station_id AS station_start_id, end_station_id AS station_end_id FROM bike_rentals
