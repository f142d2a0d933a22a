-- uses: protected_customers
SELECT id_client, id_client_pseudo FROM protected_customers
