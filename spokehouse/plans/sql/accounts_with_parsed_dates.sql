-- uses: readable_dates
SELECT u.* REPLACE (b.parsed AS birthdate, r.parsed AS registration_date)
FROM user_accounts u
LEFT JOIN readable_dates b ON b.text = u.birthdate
LEFT JOIN readable_dates r ON r.text = u.registration_date
