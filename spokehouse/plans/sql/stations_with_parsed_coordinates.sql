SELECT * REPLACE (
    if(regexp_full_match(latitude, '-?(\d+\.?\d*|\.\d+)'), try_cast(latitude AS DECIMAL(18, 8)), NULL) AS latitude,
    if(regexp_full_match(longitude, '-?(\d+\.?\d*|\.\d+)'), try_cast(longitude AS DECIMAL(18, 8)), NULL) AS longitude
)
FROM bike_stations
