-- uses: masked_customers
WITH exact AS (
    SELECT *, count(DISTINCT id_client) OVER (PARTITION BY area, band) >= 5 AS is_safe
    FROM (
        SELECT
            id_client, ville_generalisee AS area,
            if(isfinite(montant_achat), floor(montant_achat / 10) * 10 + 0, NULL) AS band
        FROM masked_customers
    )
),
by_area AS (
    SELECT id_client, area, count(DISTINCT id_client) OVER (PARTITION BY area) >= 5 AS is_safe
    FROM exact
    WHERE NOT exact.is_safe
)
SELECT area AS ville_generalisee, band AS amount_band, 'none' AS withheld FROM exact WHERE is_safe
UNION ALL SELECT if(is_safe, area, NULL), NULL, if(is_safe, 'amount', 'amount_and_area') FROM by_area
