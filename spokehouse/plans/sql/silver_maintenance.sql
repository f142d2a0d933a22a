-- uses: readable_times
SELECT m.log_id AS maintenance_id, m.bike_id, m.issue_description, t.parsed::DATE AS maintenance_date, m.cost_eur
FROM bike_maintenance_logs m
LEFT JOIN readable_times t ON t.text = m.report_date
WHERE m.bike_id IS NOT NULL
