-- uses: silver_rentals, silver_bikes, silver_maintenance
WITH fleet AS (SELECT DISTINCT bike_id, bike_type FROM silver_bikes),
faults AS (
    SELECT bike_type, cost_eur, lower(trim(split_part(issue_description, ':', 1), ' ')) AS issue
    FROM fleet JOIN silver_maintenance USING (bike_id)
),
types AS (
    SELECT bike_type, count(DISTINCT bike_id) AS bikes, count(start_time) AS trips
    FROM fleet LEFT JOIN silver_rentals USING (bike_id)
    GROUP BY ALL
)
SELECT
    t.bike_type, bikes, reports, trips, total_cost_eur, 1000 * reports / nullif(trips, 0) AS reports_per_1000_trips,
    (
        SELECT issue FROM faults f WHERE f.bike_type IS NOT DISTINCT FROM t.bike_type AND issue <> ''
        GROUP BY issue ORDER BY count(*) DESC, issue LIMIT 1
    ) AS top_issue
FROM types t, LATERAL (
    SELECT count(*) AS reports, ifnull(sum(cost_eur), 0)::DECIMAL(22, 2) AS total_cost_eur
    FROM faults f WHERE f.bike_type IS NOT DISTINCT FROM t.bike_type
)
