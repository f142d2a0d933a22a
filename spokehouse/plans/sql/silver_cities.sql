SELECT * REPLACE (ifnull(c.region, 'Region Inconnue') AS region) FROM cities c WHERE city_id IS NOT NULL
