-- The protected table as CSV carries it, with empty text turned to null before protection.
-- uses: protected_customers
SELECT * REPLACE (
    nullif(id_client, '') AS id_client, nullif(nom, '') AS nom, nullif(prenom, '') AS prenom,
    nullif(email, '') AS email, nullif(telephone, '') AS telephone, nullif(code_postal, '') AS code_postal,
    nullif(ville, '') AS ville, nullif(telephone_masque, '') AS telephone_masque,
    if(nom = '', NULL, nom_masque) AS nom_masque, if(prenom = '', NULL, prenom_masque) AS prenom_masque,
    if(id_client = '', NULL, id_client_pseudo) AS id_client_pseudo, if(email = '', NULL, email_hash) AS email_hash
)
FROM protected_customers
