-- uses: silver_sessions
SELECT *, sessions / sum(sessions) OVER (PARTITION BY session_month) AS month_share
FROM (
    SELECT
        date_trunc('month', start_time)::DATE AS session_month, device_type, count(*) AS sessions,
        count(DISTINCT user_id) AS unique_users, avg(duration_seconds) FILTER (duration_seconds >= 0) AS mean_seconds
    FROM silver_sessions
    GROUP BY ALL
)
