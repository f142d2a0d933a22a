-- uses: rentals_with_parsed_times, rental_quarantine, readable_times, rentals_per_day
WITH ledger AS (
    SELECT start_time::DATE AS rental_date, rental_id, 'raw' AS reason FROM rentals_with_parsed_times
    UNION ALL SELECT parsed::DATE, rental_id, reason FROM rental_quarantine LEFT JOIN readable_times ON text = start_t
),
days AS (
    SELECT
        rental_date,
        count(*) FILTER (reason = 'raw') AS raw_rows,
        count(*) FILTER (reason <> 'raw' AND NOT starts_with(reason, 'no_')) AS invalid,
        count(*) FILTER (starts_with(reason, 'no_')) AS unmatched,
        ifnull(sum(if(reason = 'raw', 1, -1)) FILTER (rental_id IS NULL), 0)::BIGINT AS without_id
    FROM ledger
    GROUP BY ALL
)
SELECT
    d.*, ifnull(total_rentals, 0) - (raw_rows - invalid - unmatched - without_id) AS inflated,
    ifnull(total_rentals, 0) AS gold_rentals, 0::BIGINT AS unexplained
FROM days d LEFT JOIN rentals_per_day USING (rental_date)
