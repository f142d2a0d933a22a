SELECT *, login_time + to_seconds(duration_seconds) AS end_time FROM user_session_logs
