SELECT * REPLACE (nullif(issue_description, '') AS issue_description, nullif(report_date, '') AS report_date)
FROM bike_maintenance_logs
