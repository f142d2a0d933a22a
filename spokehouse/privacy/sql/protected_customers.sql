-- uses: masked_customers, keyed_hashes
SELECT c.*, left(i.digest, 16) AS id_client_pseudo, e.digest AS email_hash
FROM masked_customers c
LEFT JOIN keyed_hashes i ON i.text = c.id_client
LEFT JOIN keyed_hashes e ON e.text = c.email
