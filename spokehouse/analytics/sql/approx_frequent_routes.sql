-- uses: silver_rentals
SELECT station_start_id, station_end_id, count(*) AS approx_trips
FROM silver_rentals
WHERE station_start_id IS NOT NULL AND station_end_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 2000 * count(*) > sum(count(*)) OVER ()
