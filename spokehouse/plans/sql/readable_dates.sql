-- Every readable date text of the accounts, with its value.
SELECT text, try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS parsed
FROM (SELECT DISTINCT unnest([birthdate, registration_date]) AS text FROM user_accounts)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND text NOT LIKE '%0000%'
