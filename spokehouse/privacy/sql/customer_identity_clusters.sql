WITH RECURSIVE contacts AS (
    SELECT id_client, lower(trim(email, ' ')) AS contact FROM customer_records WHERE contains(email, '@')
    UNION
    SELECT id_client, right(regexp_replace(telephone, '[^0-9]', '', 'g'), 9) AS digits
    FROM customer_records
    WHERE length(digits) = 9 AND digits <> '000000000'
),
links AS (
    SELECT DISTINCT a.id_client AS a, b.id_client AS b FROM contacts a JOIN contacts b USING (contact)
    WHERE a.id_client <> b.id_client
),
reached(id_client, origin) AS (
    SELECT DISTINCT id_client, id_client FROM customer_records WHERE id_client IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id_client WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id_client, min(origin) AS cluster_id FROM reached GROUP BY ALL)
