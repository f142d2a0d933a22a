-- The customer table with the protections that need no key.
SELECT
    * EXCLUDE (last_names, first_names, visible_end, initial),
    last_names[('0x' || right(sha256(nom), 8))::BIGINT % len(last_names) + 1] AS nom_masque,
    first_names[('0x' || right(sha256(prenom), 8))::BIGINT % len(first_names) + 1] AS prenom_masque,
    regexp_replace(left(telephone, length(telephone) - length(visible_end)), '\p{Nd}', 'X', 'g') || visible_end
        AS telephone_masque,
    CASE
        WHEN regexp_full_match(code_postal, '\p{Nd}{5}') THEN left(code_postal, 2)
        WHEN initial <> '' THEN 'REG_' || upper(replace(initial, 'ß', 'SS'))
        ELSE 'REG_INCONNU'
    END AS ville_generalisee
FROM (
    SELECT
        *, $last_names AS last_names, $first_names AS first_names,
        regexp_extract(telephone, '(\p{Nd}\P{Nd}*){0,2}\z') AS visible_end,
        regexp_extract(ville, '[^\p{Z}\t-\r\x{85}]') AS initial
    FROM customer_records
)
