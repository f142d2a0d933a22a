-- uses: enrich_rentals
SELECT
    start_time::DATE AS rental_date, city_name, station_name, bike_type, subscription_type,
    count(id) AS total_rentals,
    ((sum(epoch_us(end_time) - epoch_us(start_time)) + 300000 * count(*)) // (600000 * count(*)))::DOUBLE / 100
        AS average_duration_minutes,
    count(DISTINCT user_id) AS unique_users
FROM enrich_rentals
GROUP BY ALL
