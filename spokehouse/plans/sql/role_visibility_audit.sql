-- uses: gold_role_datasets
SELECT role_name, city_name, count(*) AS gold_rows FROM gold_role_datasets GROUP BY ALL
