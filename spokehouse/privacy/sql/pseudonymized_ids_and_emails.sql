-- uses: protected_customers
SELECT id_client, id_client_pseudo, email_hash FROM protected_customers
