-- uses: silver_bikes, silver_maintenance
WITH fleet AS (
    SELECT *, count(*) OVER (PARTITION BY bike_type, status) AS bikes
    FROM (SELECT DISTINCT bike_id, bike_type, status FROM silver_bikes)
)
SELECT
    bike_type, status, nullif(lower(trim(split_part(issue_description, ':', 1), ' ')), '') AS issue, bikes,
    count(m.bike_id) AS reports, count(DISTINCT m.bike_id) AS bikes_affected,
    ifnull(sum(cost_eur), 0)::DECIMAL(22, 2) AS total_cost_eur, bikes_affected / bikes AS affected_share
FROM fleet f LEFT JOIN silver_maintenance m ON f.bike_id = m.bike_id
GROUP BY 1, 2, 3, 4
QUALIFY reports > 0 OR sum(reports) OVER (PARTITION BY bike_type, status) = 0
