-- uses: silver_users, silver_rentals, keyed_hashes
WITH buying AS (
    SELECT lower(trim(email, ' ')) AS text, count(*) AS purchases, sum(montant_achat) AS total_amount
    FROM customer_records
    WHERE contains(email, '@')
    GROUP BY ALL
),
riding AS (
    SELECT text, count(DISTINCT user_id) AS accounts, count(start_time) AS trips
    FROM (SELECT DISTINCT lower(trim(email, ' ')) AS text, user_id FROM silver_users)
    LEFT JOIN silver_rentals USING (user_id)
    GROUP BY ALL
)
SELECT digest AS email_hash, purchases, total_amount, accounts, trips
FROM buying JOIN riding USING (text) JOIN keyed_hashes USING (text)
