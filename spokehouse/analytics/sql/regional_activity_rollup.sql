-- uses: enrich_rentals
SELECT
    CASE grouping(region, city_name, rental_month) WHEN 0 THEN 'month' WHEN 1 THEN 'city' WHEN 3 THEN 'region'
        ELSE 'total' END AS grain,
    region, city_name, rental_month,
    count(*) AS trips, avg(duration_minutes) AS mean_minutes, count(DISTINCT user_id) AS riders
FROM (SELECT *, date_trunc('month', start_time)::DATE AS rental_month FROM enrich_rentals)
GROUP BY ROLLUP (region, city_name, rental_month)
HAVING count(*) > 0
