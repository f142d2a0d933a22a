-- uses: silver_users, trip_history
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('month', min(registration_date))::DATE AS cohort_month FROM silver_users GROUP BY 1
    )
)
SELECT
    cohort_month, date_diff('month', cohort_month, start_time::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS active_riders, count(DISTINCT user_id) / cohort_size AS retention
FROM cohorts JOIN trip_history USING (user_id)
WHERE start_time >= cohort_month
GROUP BY 1, 2, 3
