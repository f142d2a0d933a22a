-- uses: rentals_with_parsed_times, archive_with_parsed_times, readable_times, bike_type_labels
-- uses: stations_with_parsed_coordinates, accounts_with_plausible_births, accounts_with_parsed_dates
WITH counts AS (
    SELECT
        'bike_rentals' AS table_name, count(*) AS total_rows,
        count(*) - count(start_t) AS null_start_t, count(*) - count(end_t) AS null_end_t,
        count(start_t) FILTER (start_time IS NULL) AS bad_start_t, count(end_t) FILTER (end_time IS NULL) AS bad_end_t,
        count(*) FILTER ((end_time >= start_time + INTERVAL 2 MINUTE) IS NOT TRUE) AS invalid_trip
    FROM rentals_with_parsed_times
    UNION ALL BY NAME
    SELECT
        'rentals_archive_2022' AS table_name, count(*) AS total_rows,
        count(*) - count(start_t) AS null_start_t, count(*) - count(end_t) AS null_end_t,
        count(start_t) FILTER (start_time IS NULL) AS bad_start_t, count(end_t) FILTER (end_time IS NULL) AS bad_end_t,
        count(*) FILTER ((end_time >= start_time + INTERVAL 2 MINUTE) IS NOT TRUE) AS invalid_trip
    FROM archive_with_parsed_times
    UNION ALL BY NAME
    SELECT
        'bike_stations' AS table_name, count(*) AS total_rows,
        count(*) - count(station_name) AS null_station_name, count(*) - count(capacity) AS null_capacity,
        count(*) - count(latitude) AS null_latitude, count(*) - count(longitude) AS null_longitude,
        count(latitude) - (SELECT count(latitude) FROM stations_with_parsed_coordinates) AS bad_latitude,
        count(longitude) - (SELECT count(longitude) FROM stations_with_parsed_coordinates) AS bad_longitude,
        (SELECT count(*) FROM bike_stations ANTI JOIN cities USING (city_id)) AS orphan_city,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT station_name, city_id FROM bike_stations))
            AS duplicate_station
    FROM bike_stations
    UNION ALL BY NAME
    SELECT
        'bikes' AS table_name, count(*) AS total_rows,
        count(*) - count(bike_id) AS null_bike_id, count(*) - count(status) AS null_status,
        count(*) FILTER (label <> bike_type) AS nonstandard_bike_type
    FROM bikes LEFT JOIN bike_type_labels USING (bike_type)
    UNION ALL BY NAME
    SELECT
        'user_accounts' AS table_name, count(*) AS total_rows, count(*) - count(user_id) AS null_user_id,
        count(birthdate) - (SELECT count(birthdate) FROM accounts_with_parsed_dates) AS bad_birthdate,
        count(registration_date) - (SELECT count(registration_date) FROM accounts_with_parsed_dates)
            AS bad_registration_date,
        count(*) - (SELECT count(*) FROM accounts_with_plausible_births) AS birth_year
    FROM user_accounts
    UNION ALL BY NAME
    SELECT
        'cities' AS table_name, count(*) AS total_rows,
        count(*) - count(city_id) AS null_city_id, count(*) - count(c.region) AS null_region
    FROM cities c
    UNION ALL BY NAME
    SELECT
        'weather_forecast_hourly' AS table_name, count(*) AS total_rows,
        count(*) - count(forecast_time) AS null_forecast_time,
        count(*) - count(temperature_celsius) AS null_temperature_celsius,
        count(*) - count(precipitation_mm) AS null_precipitation_mm
    FROM weather_forecast_hourly
    UNION ALL BY NAME
    SELECT
        'bike_maintenance_logs' AS table_name, count(*) AS total_rows,
        count(*) - count(bike_id) AS null_bike_id, count(report_date) - count(parsed) AS bad_report_date
    FROM bike_maintenance_logs LEFT JOIN readable_times ON text = report_date
    UNION ALL BY NAME
    SELECT
        'marketing_campaigns' AS table_name, count(*) AS total_rows,
        count(*) - count(start_date) AS null_start_date, count(*) - count(budget_eur) AS null_budget_eur
    FROM marketing_campaigns
    UNION ALL BY NAME
    SELECT
        'subscriptions' AS table_name, count(*) AS total_rows,
        count(*) - count(subscription_id) AS null_subscription_id,
        count(*) - count(subscription_type) AS null_subscription_type
    FROM subscriptions
    UNION ALL BY NAME
    SELECT
        'user_session_logs' AS table_name, count(*) AS total_rows,
        count(*) - count(login_time) AS null_login_time, count(*) - count(device_type) AS null_device_type
    FROM user_session_logs
)
SELECT table_name, check_name, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE bad_rows)
