-- uses: released_customers
SELECT 'Admin_Sécurité' AS role_name, 'clients_data_view_Admin_Securite' AS dataset, * FROM released_customers
UNION ALL BY NAME
SELECT
    'Analyste_Marketing' AS role_name, 'clients_data_view_Analyste_Marketing' AS dataset,
    id_client_pseudo, montant_achat, ville_generalisee
FROM released_customers
UNION ALL BY NAME
SELECT
    'Support_Client_N1' AS role_name, 'clients_data_view_Support_Client_N1' AS dataset,
    id_client_pseudo, nom_masque, prenom_masque, telephone_masque, montant_achat
FROM released_customers
