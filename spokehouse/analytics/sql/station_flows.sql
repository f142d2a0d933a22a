-- uses: silver_rentals, silver_stations
WITH positions AS (
    SELECT station_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM silver_stations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
),
routes AS (
    SELECT station_start_id, station_end_id, count(*) AS trips, median(duration_minutes) AS median_minutes
    FROM silver_rentals
    WHERE station_start_id IS NOT NULL AND station_end_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    r.*,
    2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))
        AS distance_km
FROM routes r
LEFT JOIN positions a ON a.station_id = station_start_id
LEFT JOIN positions b ON b.station_id = station_end_id
