-- uses: stations_with_parsed_coordinates
SELECT * FROM (
    SELECT * REPLACE (ifnull(capacity, 0) AS capacity)
    FROM stations_with_parsed_coordinates SEMI JOIN cities USING (city_id)
    WHERE COLUMNS(['station_name', 'latitude', 'longitude']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY station_name, city_id ORDER BY station_id, latitude, longitude, capacity) = 1
