-- uses: gold_daily_activity
SELECT * FROM gold_daily_activity WHERE city_name = 'Lyon'
