-- uses: bikes_with_standard_types
SELECT * REPLACE (ifnull(status, 'unknown') AS status) FROM bikes_with_standard_types WHERE bike_id IS NOT NULL
