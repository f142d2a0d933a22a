-- uses: gold_daily_activity
SELECT rental_date, sum(total_rentals)::BIGINT AS total_rentals FROM gold_daily_activity GROUP BY ALL
