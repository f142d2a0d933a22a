-- uses: silver_rentals
WITH marked AS (
    SELECT *, start_time > max(end_time) OVER earlier + INTERVAL 15 MINUTE AS after_break
    FROM silver_rentals
    WHERE user_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    user_id, min(start_time) AS journey_start, max(end_time) AS journey_end,
    count(*) AS trips, sum(duration_minutes) AS riding_minutes
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY start_time) AS journey FROM marked)
GROUP BY user_id, journey
