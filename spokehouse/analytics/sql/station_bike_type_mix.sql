-- uses: silver_rentals, silver_bikes, silver_stations
SELECT
    *, departures / nullif(sum(departures) OVER (PARTITION BY city_id, station_name), 0) AS station_share,
    sum(departures) OVER (PARTITION BY city_id, bike_type) / nullif(sum(departures) OVER (PARTITION BY city_id), 0)
        AS city_share
FROM (
    -- DuckDB can hit an internal error if the trips are parsed and joined in one pipeline.
    WITH trips AS MATERIALIZED (FROM silver_rentals)
    SELECT
        city_id, station_name, bike_type, station_id,
        count(*) FILTER (station_start_id = station_id) AS departures,
        count(*) FILTER (station_end_id = station_id) AS arrivals
    FROM trips
    JOIN (SELECT DISTINCT bike_id, bike_type FROM silver_bikes) USING (bike_id)
    JOIN silver_stations ON station_id IN (station_start_id, station_end_id)
    GROUP BY ALL
)
