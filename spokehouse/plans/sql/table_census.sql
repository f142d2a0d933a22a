SELECT *, row_number() OVER (ORDER BY table_schema, table_name)::INT AS ordinal
FROM (
    SELECT 'crm' AS table_schema, 'customer_records' AS table_name, count(*) AS row_count FROM customer_records
    UNION ALL SELECT 'raw', 'bike_rentals', count(*) FROM bike_rentals
    UNION ALL SELECT 'raw', 'rentals_archive_2022', count(*) FROM rentals_archive_2022
    UNION ALL SELECT 'raw', 'bikes', count(*) FROM bikes
    UNION ALL SELECT 'raw', 'bike_stations', count(*) FROM bike_stations
    UNION ALL SELECT 'raw', 'cities', count(*) FROM cities
    UNION ALL SELECT 'raw', 'user_accounts', count(*) FROM user_accounts
    UNION ALL SELECT 'raw', 'subscriptions', count(*) FROM subscriptions
    UNION ALL SELECT 'raw', 'weather_forecast_hourly', count(*) FROM weather_forecast_hourly
    UNION ALL SELECT 'raw', 'bike_maintenance_logs', count(*) FROM bike_maintenance_logs
    UNION ALL SELECT 'raw', 'marketing_campaigns', count(*) FROM marketing_campaigns
    UNION ALL SELECT 'raw', 'user_session_logs', count(*) FROM user_session_logs
)
