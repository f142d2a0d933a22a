SELECT * FROM bike_rentals
