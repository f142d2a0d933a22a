-- uses: silver_stations, silver_bikes, silver_users, silver_rentals, silver_rental_archive, silver_cities
-- uses: silver_weather, silver_maintenance, silver_campaigns, silver_subscriptions, silver_sessions
SELECT table_name, 'silver' AS layer, row_count
FROM (
    SELECT 'bikes_station' AS table_name, count(*) AS row_count FROM silver_stations
    UNION ALL SELECT 'bikes', count(*) FROM silver_bikes
    UNION ALL SELECT 'user_accounts', count(*) FROM silver_users
    UNION ALL SELECT 'bikes_rentals', count(*) FROM silver_rentals
    UNION ALL SELECT 'rental_archives_2022', count(*) FROM silver_rental_archive
    UNION ALL SELECT 'cities', count(*) FROM silver_cities
    UNION ALL SELECT 'weather_forecast_hourly', count(*) FROM silver_weather
    UNION ALL SELECT 'bike_maintenance_logs', count(*) FROM silver_maintenance
    UNION ALL SELECT 'marketing_campaigns', count(*) FROM silver_campaigns
    UNION ALL SELECT 'subscriptions', count(*) FROM silver_subscriptions
    UNION ALL SELECT 'user_session_logs', count(*) FROM silver_sessions
)
