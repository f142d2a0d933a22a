-- uses: silver_campaigns, trip_history
SELECT
    *, 100 * (trips_during - trips_before) / nullif(trips_before, 0) AS uplift_pct,
    budget_eur::DOUBLE / if(trips_during > trips_before, trips_during - trips_before, NULL) AS cost_per_extra_trip
FROM (
    SELECT
        campaign_id, start_date, end_date, budget_eur,
        CASE WHEN end_date >= start_date THEN
            (SELECT count(*) FROM trip_history WHERE start_time::DATE BETWEEN start_date AND end_date)
        END AS trips_during,
        CASE WHEN end_date >= start_date THEN
            (SELECT count(*) FROM trip_history
             WHERE start_date - start_time::DATE BETWEEN 1 AND end_date - start_date + 1)
        END AS trips_before
    FROM silver_campaigns
)
