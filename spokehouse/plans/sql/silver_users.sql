-- uses: accounts_with_plausible_births, readable_dates
SELECT u.* REPLACE (b.parsed AS birthdate, r.parsed AS registration_date) RENAME (subscription_id AS sub_id)
FROM accounts_with_plausible_births u
LEFT JOIN readable_dates b ON b.text = u.birthdate
LEFT JOIN readable_dates r ON r.text = u.registration_date
WHERE user_id IS NOT NULL
