-- uses: masked_customers
SELECT id_client, telephone_masque FROM masked_customers
