SELECT * FROM user_accounts
WHERE regexp_extract(birthdate, '\A\d{4}') > '1920' OR regexp_extract(birthdate, '\A\d\d/\d\d/(\d{4})\z', 1) > '1920'
