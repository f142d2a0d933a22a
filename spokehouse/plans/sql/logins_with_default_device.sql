SELECT * REPLACE (ifnull(device_type, 'unknown') AS device_type) FROM user_session_logs
