-- uses: silver_rentals, silver_stations, silver_cities, silver_users, silver_subscriptions
WITH reached AS MATERIALIZED (
    SELECT trip, user_id, region, city_name, sub_type
    FROM (SELECT *, row_number() OVER () AS trip FROM silver_rentals)
    JOIN silver_stations ON station_id = station_start_id
    JOIN silver_cities USING (city_id)
    JOIN silver_users USING (user_id)
    JOIN silver_subscriptions USING (sub_id)
)
SELECT
    grain, region, city_name, sub_type, count(DISTINCT trip) AS trips, count(DISTINCT user_id) AS riders,
    riders / sum(riders) OVER (PARTITION BY grain, region, city_name) AS rider_share,
    rank() OVER (PARTITION BY grain, region, city_name ORDER BY riders DESC)::INT AS popularity_rank
FROM (
    SELECT 'city' AS grain, * FROM reached
    UNION ALL SELECT 'region', * REPLACE (NULL AS city_name) FROM reached
)
GROUP BY 1, 2, 3, 4
