SELECT DISTINCT * FROM bike_rentals
