-- uses: silver_rentals, silver_bikes
SELECT
    bike_type, row_number() OVER (PARTITION BY bike_type ORDER BY count(*) DESC, bike_id)::INT AS type_rank,
    bike_id, count(*) AS trips, sum(duration_minutes) AS minutes_used
FROM (SELECT DISTINCT bike_id, bike_type FROM silver_bikes) JOIN silver_rentals USING (bike_id)
GROUP BY bike_type, bike_id
QUALIFY type_rank <= 10
