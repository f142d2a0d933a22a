-- uses: silver_rentals, silver_sessions
SELECT s.user_id, s.start_time AS login_time, s.device_type, min(t.start_time) AS first_trip_start
FROM silver_sessions s
JOIN silver_rentals t
    ON t.user_id = s.user_id AND t.start_time BETWEEN s.start_time AND s.start_time + INTERVAL 15 MINUTE
GROUP BY ALL
