SELECT * FROM bike_rentals SEMI JOIN user_accounts USING (user_id)
