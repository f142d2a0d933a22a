SELECT * FROM bike_stations
WHERE regexp_full_match(latitude, '-?(\d+\.?\d*|\.\d+)') AND regexp_full_match(longitude, '-?(\d+\.?\d*|\.\d+)')
