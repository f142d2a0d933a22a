-- uses: silver_rentals
SELECT *, (epoch_us(least(end_time, busy_until)) - epoch_us(start_time)) / 6e7 AS overlap_minutes
FROM (
    SELECT *, max(end_time) OVER earlier AS busy_until
    FROM (SELECT DISTINCT bike_id, start_time, end_time FROM silver_rentals WHERE bike_id IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY bike_id ORDER BY start_time, end_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE start_time < busy_until
