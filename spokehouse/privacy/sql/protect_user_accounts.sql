-- uses: silver_users, keyed_hashes
SELECT
    birthdate, registration_date, sub_id,
    last_names[('0x' || right(sha256(last_name), 8))::BIGINT % len(last_names) + 1] AS nom_masque,
    first_names[('0x' || right(sha256(first_name), 8))::BIGINT % len(first_names) + 1] AS prenom_masque,
    left(i.digest, 16) AS id_client_pseudo, e.digest AS email_hash
FROM (SELECT *, $last_names AS last_names, $first_names AS first_names FROM silver_users) u
LEFT JOIN keyed_hashes i ON i.text = u.user_id::VARCHAR
LEFT JOIN keyed_hashes e ON e.text = u.email
