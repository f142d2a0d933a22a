-- uses: gold_daily_activity, gold_for_role
SELECT 'marketing_user' AS role_name, * FROM gold_daily_activity
UNION ALL SELECT 'manager_lyon', * FROM gold_for_role
