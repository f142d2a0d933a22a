-- Every readable time text of the raw tables, with its value.
SELECT text, try_cast(trim(text, ' ') AS TIMESTAMP) AS parsed
FROM (
    SELECT unnest([start_t, end_t]) AS text FROM bike_rentals
    UNION SELECT unnest([start_t, end_t]) FROM rentals_archive_2022
    UNION SELECT report_date FROM bike_maintenance_logs
)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
  AND text NOT LIKE '%0000-%'
