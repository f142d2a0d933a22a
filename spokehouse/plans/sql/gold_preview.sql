-- uses: gold_daily_activity
SELECT * FROM gold_daily_activity ORDER BY ALL LIMIT 10
