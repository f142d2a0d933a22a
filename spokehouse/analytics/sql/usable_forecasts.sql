-- uses: silver_weather
SELECT * FROM silver_weather WHERE city_id IS NOT NULL AND isfinite(temperature_celsius) AND isfinite(precipitation_mm)
