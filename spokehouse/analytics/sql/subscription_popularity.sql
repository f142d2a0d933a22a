-- uses: silver_subscriptions, silver_users, silver_rentals
SELECT *, holders / nullif(sum(holders) OVER (), 0) AS holder_share
FROM (
    SELECT
        sub_type, count(DISTINCT h.user_id) AS holders, count(DISTINCT t.user_id) AS riding_holders,
        count(start_time) AS trips
    FROM (SELECT DISTINCT sub_type, user_id FROM silver_subscriptions LEFT JOIN silver_users USING (sub_id)) h
    LEFT JOIN silver_rentals t ON t.user_id = h.user_id
    GROUP BY ALL
)
