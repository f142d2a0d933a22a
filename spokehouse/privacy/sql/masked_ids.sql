SELECT
    regexp_replace(left(id_client, length(id_client) - length(visible_end)), '\p{Nd}', 'X', 'g') || visible_end
        AS id_client_masque
FROM (SELECT id_client, regexp_extract(id_client, '(\p{Nd}\P{Nd}*){0,4}\z') AS visible_end FROM customer_records)
