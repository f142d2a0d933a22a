-- uses: protected_customers
SELECT id_client_pseudo, montant_achat, ville_generalisee FROM protected_customers
