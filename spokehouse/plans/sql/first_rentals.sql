SELECT * FROM bike_rentals ORDER BY ALL LIMIT 10
