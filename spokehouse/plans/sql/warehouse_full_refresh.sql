-- uses: silver_refresh, gold_daily_activity
SELECT * FROM silver_refresh
UNION ALL SELECT 'gold_daily_activity', 'gold', count(*) FROM gold_daily_activity
