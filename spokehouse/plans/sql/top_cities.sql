-- uses: gold_daily_activity
SELECT row_number() OVER (ORDER BY total_rentals DESC, city_name)::INT AS city_rank, *
FROM (SELECT city_name, sum(total_rentals)::BIGINT AS total_rentals FROM gold_daily_activity GROUP BY ALL)
QUALIFY city_rank <= 3
