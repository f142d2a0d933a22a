-- uses: enrich_rentals
WITH aged AS (
    SELECT
        *,
        year(start_time) - year(birthdate) - (strftime(start_time, '%m%d') < strftime(birthdate, '%m%d'))::INT AS years
    FROM enrich_rentals
)
SELECT *, trips / sum(trips) OVER (PARTITION BY age_band) AS band_share
FROM (
    SELECT
        if(years >= 0, years // 10 * 10, NULL)::INT AS age_band, subscription_type, bike_type,
        count(*) AS trips, count(DISTINCT user_id) AS riders, avg(duration_minutes) AS mean_minutes
    FROM aged
    GROUP BY ALL
)
