-- uses: masked_customers
SELECT
    ville_generalisee, if(isfinite(montant_achat), floor(montant_achat / 10) * 10, NULL) AS amount_band,
    count(*) AS purchases, count(DISTINCT id_client) AS customers, count(DISTINCT id_client) < 5 AS at_risk
FROM masked_customers
GROUP BY ALL
