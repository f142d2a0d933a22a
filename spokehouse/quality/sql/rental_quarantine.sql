-- uses: rentals_with_parsed_times, silver_bikes, silver_stations, silver_users, silver_subscriptions
SELECT * FROM (
    SELECT
        * EXCLUDE (start_time, end_time),
        CASE
            WHEN start_t IS NULL OR end_t IS NULL THEN 'missing_time'
            WHEN start_time IS NULL OR end_time IS NULL THEN 'unreadable_time'
            WHEN end_time <= start_time THEN 'not_after_start'
            WHEN end_time < start_time + INTERVAL 2 MINUTE THEN 'too_short'
            WHEN (bike_id IN (SELECT bike_id FROM silver_bikes)) IS NOT TRUE THEN 'no_bike'
            WHEN (start_station_id IN (SELECT station_id FROM silver_stations)) IS NOT TRUE THEN 'no_station'
            WHEN (user_id IN (SELECT user_id FROM silver_users)) IS NOT TRUE THEN 'no_user'
            WHEN (user_id IN (SELECT user_id FROM silver_users JOIN silver_subscriptions USING (sub_id))) IS NOT TRUE
                THEN 'no_subscription'
        END AS reason
    FROM rentals_with_parsed_times
)
WHERE reason IS NOT NULL
