SELECT * REPLACE (ifnull(budget_eur, 0)::DECIMAL(12, 2) AS budget_eur)
FROM marketing_campaigns
WHERE start_date IS NOT NULL
