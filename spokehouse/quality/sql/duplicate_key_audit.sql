SELECT table_name, key_value, count(*) AS row_count, count(*) FILTER (is_first_copy) AS versions
FROM (
    SELECT 'bike_rentals' AS table_name, rental_id AS key_value, row_number() OVER (PARTITION BY t) = 1 AS is_first_copy
    FROM bike_rentals t
    UNION ALL SELECT 'bikes', bike_id, row_number() OVER (PARTITION BY t) = 1 FROM bikes t
    UNION ALL SELECT 'bike_stations', station_id, row_number() OVER (PARTITION BY t) = 1 FROM bike_stations t
    UNION ALL SELECT 'cities', city_id, row_number() OVER (PARTITION BY t) = 1 FROM cities t
    UNION ALL SELECT 'user_accounts', user_id, row_number() OVER (PARTITION BY t) = 1 FROM user_accounts t
    UNION ALL SELECT 'subscriptions', subscription_id, row_number() OVER (PARTITION BY t) = 1 FROM subscriptions t
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
