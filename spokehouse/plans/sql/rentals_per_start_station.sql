SELECT start_station_id, count(*) AS row_count FROM bike_rentals GROUP BY ALL
