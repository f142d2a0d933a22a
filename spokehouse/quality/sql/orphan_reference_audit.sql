WITH audited(table_name, column_name) AS (
    VALUES ('bike_rentals', 'bike_id'), ('bike_rentals', 'user_id'), ('bike_rentals', 'start_station_id'),
        ('bike_rentals', 'end_station_id'), ('rentals_archive_2022', 'bike_id'), ('rentals_archive_2022', 'user_id'),
        ('bike_maintenance_logs', 'bike_id'), ('user_session_logs', 'user_id'), ('user_accounts', 'subscription_id'),
        ('bike_stations', 'city_id'), ('weather_forecast_hourly', 'city_id')
),
uses(table_name, column_name, id, is_known) AS (
    SELECT 'bike_rentals', 'bike_id', bike_id, bike_id IN (SELECT bike_id FROM bikes) FROM bike_rentals
    UNION ALL SELECT 'bike_rentals', 'user_id', user_id,
        user_id IN (SELECT user_id FROM user_accounts) FROM bike_rentals
    UNION ALL SELECT 'bike_rentals', 'start_station_id', start_station_id,
        start_station_id IN (SELECT station_id FROM bike_stations) FROM bike_rentals
    UNION ALL SELECT 'bike_rentals', 'end_station_id', end_station_id,
        end_station_id IN (SELECT station_id FROM bike_stations) FROM bike_rentals
    UNION ALL SELECT 'rentals_archive_2022', 'bike_id', bike_id,
        bike_id IN (SELECT bike_id FROM bikes) FROM rentals_archive_2022
    UNION ALL SELECT 'rentals_archive_2022', 'user_id', user_id,
        user_id IN (SELECT user_id FROM user_accounts) FROM rentals_archive_2022
    UNION ALL SELECT 'bike_maintenance_logs', 'bike_id', bike_id,
        bike_id IN (SELECT bike_id FROM bikes) FROM bike_maintenance_logs
    UNION ALL SELECT 'user_session_logs', 'user_id', user_id,
        user_id IN (SELECT user_id FROM user_accounts) FROM user_session_logs
    UNION ALL SELECT 'user_accounts', 'subscription_id', subscription_id,
        subscription_id IN (SELECT subscription_id FROM subscriptions) FROM user_accounts
    UNION ALL SELECT 'bike_stations', 'city_id', city_id,
        city_id IN (SELECT city_id FROM cities) FROM bike_stations
    UNION ALL SELECT 'weather_forecast_hourly', 'city_id', city_id,
        city_id IN (SELECT city_id FROM cities) FROM weather_forecast_hourly
)
SELECT
    a.table_name, a.column_name, count(u.table_name) AS total_rows, count(u.table_name) - count(id) AS null_rows,
    count(id) FILTER (is_known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT id) FILTER (is_known IS NOT TRUE) AS orphan_ids
FROM audited a LEFT JOIN uses u USING (table_name, column_name)
GROUP BY ALL
