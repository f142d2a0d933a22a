-- uses: silver_rentals, silver_bikes, silver_stations, silver_cities, silver_users, silver_subscriptions
SELECT t.*, bike_type, station_name, city_id, city_name, region, birthdate, sub_type AS subscription_type
FROM silver_rentals t
JOIN silver_stations ON station_id = station_start_id
JOIN silver_cities USING (city_id)
JOIN silver_bikes USING (bike_id)
JOIN silver_users USING (user_id)
JOIN silver_subscriptions USING (sub_id)
