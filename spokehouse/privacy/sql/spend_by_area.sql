-- uses: marketing_view
SELECT
    ville_generalisee, count(*) AS purchases, count(DISTINCT id_client_pseudo) AS customers,
    sum(montant_achat) FILTER (isfinite(montant_achat)) AS total_amount,
    avg(montant_achat) FILTER (isfinite(montant_achat)) AS mean_amount
FROM marketing_view
GROUP BY ALL
