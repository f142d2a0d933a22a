-- uses: silver_rentals, silver_sessions
SELECT t.id, t.user_id, t.start_time, s.session_id, s.device_type, s.start_time AS login_time
FROM (SELECT *, row_number() OVER () AS trip_number FROM silver_rentals) t
LEFT JOIN silver_sessions s
    ON s.user_id = t.user_id AND s.start_time BETWEEN t.start_time - INTERVAL 15 MINUTE AND t.start_time
QUALIFY row_number() OVER (
    PARTITION BY trip_number ORDER BY s.start_time DESC, s.session_id DESC, s.device_type DESC
) = 1
