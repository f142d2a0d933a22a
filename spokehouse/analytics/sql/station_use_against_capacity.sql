-- uses: silver_rentals, silver_stations
SELECT
    *, if(capacity > 0, (departures + arrivals) / nullif(capacity, 0), NULL) AS moves_per_dock,
    rank() OVER (PARTITION BY city_id ORDER BY departures DESC)::INT AS city_rank
FROM (
    SELECT
        city_id, station_name, station_id, capacity,
        (SELECT count(*) FROM silver_rentals WHERE station_start_id = station_id) AS departures,
        (SELECT count(*) FROM silver_rentals WHERE station_end_id = station_id) AS arrivals
    FROM silver_stations
)
