-- uses: trip_history
WITH months AS (
    SELECT
        date_trunc('month', start_time)::DATE AS rental_month, count(*) AS trips,
        count(DISTINCT bike_id) AS bikes_used, avg(duration_minutes) AS mean_minutes
    FROM trip_history
    GROUP BY ALL
)
SELECT m.*, p.trips AS prior_year_trips, 100 * (m.trips - p.trips) / p.trips AS growth_pct
FROM months m LEFT JOIN months p ON p.rental_month + INTERVAL 1 YEAR = m.rental_month
