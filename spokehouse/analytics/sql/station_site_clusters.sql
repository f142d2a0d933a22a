-- uses: stations_with_parsed_coordinates
WITH RECURSIVE positions AS (
    SELECT station_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM stations_with_parsed_coordinates
    WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
links AS (
    SELECT a.station_id AS a, b.station_id AS b
    FROM positions a JOIN positions b
        ON sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
            <= sin(50 / 6371000 / 2) ^ 2
),
reached(station_id, origin) AS (
    SELECT station_id, station_id FROM positions
    UNION
    SELECT b, origin FROM reached JOIN links ON a = station_id
)
SELECT *, count(*) OVER (PARTITION BY site_id) AS site_size
FROM (SELECT station_id, min(origin) AS site_id FROM reached GROUP BY ALL)
