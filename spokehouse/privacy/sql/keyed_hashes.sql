-- The HMAC-SHA-256 of every id and email, as written and as compared.
SELECT text, sha256(unhex('$outer_key') || unhex(sha256(unhex('$inner_key') || encode(text)))) AS digest
FROM (SELECT DISTINCT unnest([id_client, email, lower(trim(email, ' '))]) AS text FROM customer_records
      UNION SELECT unnest([user_id::VARCHAR, email]) FROM user_accounts)
