-- uses: silver_rentals, silver_stations
SELECT t.*, city_id
FROM silver_rentals t JOIN (SELECT DISTINCT station_id, city_id FROM silver_stations) ON station_id = station_start_id
