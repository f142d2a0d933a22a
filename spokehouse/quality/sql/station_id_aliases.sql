-- uses: silver_stations, silver_rentals
SELECT DISTINCT
    r.station_id, k.station_id AS kept_station_id, station_name, city_id,
    (SELECT count(*) FROM silver_rentals WHERE station_start_id = r.station_id) AS lost_trips
FROM bike_stations r JOIN silver_stations k USING (station_name, city_id)
WHERE r.station_id IS NOT NULL AND NOT EXISTS (FROM silver_stations s WHERE s.station_id = r.station_id)
