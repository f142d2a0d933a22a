-- uses: logins_with_default_device
SELECT
    session_id, user_id, device_type, login_time AS start_time,
    start_time + to_seconds(duration_seconds) AS end_time, duration_seconds
FROM logins_with_default_device
WHERE start_time IS NOT NULL
