-- uses: city_trips
WITH changes AS (
    SELECT city_id, start_time AS moment, 1 AS step FROM city_trips
    UNION ALL SELECT city_id, end_time, -1 FROM city_trips
)
SELECT city_id, moment::DATE AS rental_date, under_way::BIGINT AS peak_trips, moment AS peak_time
FROM (SELECT *, sum(step) OVER (PARTITION BY city_id ORDER BY moment) AS under_way FROM changes)
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY city_id, moment::DATE ORDER BY under_way DESC, moment) = 1
