-- uses: masked_customers
SELECT id_client, ville_generalisee FROM masked_customers
