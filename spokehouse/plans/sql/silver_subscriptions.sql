SELECT subscription_id AS sub_id, ifnull(subscription_type, 'Standard') AS sub_type, price_eur
FROM subscriptions
WHERE sub_id IS NOT NULL
