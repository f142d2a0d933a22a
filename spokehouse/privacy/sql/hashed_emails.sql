-- uses: protected_customers
SELECT id_client, email_hash FROM protected_customers
