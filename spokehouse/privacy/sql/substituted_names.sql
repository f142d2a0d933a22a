-- uses: masked_customers
SELECT id_client, nom, prenom, nom_masque, prenom_masque FROM masked_customers
