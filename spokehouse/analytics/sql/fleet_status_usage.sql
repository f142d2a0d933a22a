-- uses: silver_rentals, silver_bikes
SELECT
    bike_type, status, count(*) AS bikes, sum(n)::BIGINT AS trips, count(*) FILTER (n = 0) AS never_used,
    count(*) FILTER (days_unused > 30) AS idle, count(*) FILTER (days_unused <= 30) AS active
FROM (
    SELECT
        bike_id, bike_type, status, count(start_time) AS n,
        (SELECT max(start_time)::DATE FROM silver_rentals) - max(start_time)::DATE AS days_unused
    FROM (SELECT DISTINCT bike_id, bike_type, status FROM silver_bikes) LEFT JOIN silver_rentals USING (bike_id)
    GROUP BY bike_id, bike_type, status
)
GROUP BY ALL
