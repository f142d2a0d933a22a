-- uses: gold_daily_activity
SELECT
    city_name,
    sum(n)::BIGINT AS total_rentals,
    ((2 * sum(hundredths) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS mean_of_averages,
    ((2 * sum(hundredths * n) + sum(n)) // nullif(2 * sum(n), 0))::DOUBLE / 100 AS weighted_average
FROM (
    SELECT city_name, total_rentals AS n, round(average_duration_minutes * 100)::BIGINT AS hundredths
    FROM gold_daily_activity
)
GROUP BY ALL
