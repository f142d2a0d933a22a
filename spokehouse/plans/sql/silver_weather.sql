SELECT forecast_time AS date_time, city_id, coalesce(COLUMNS(['temperature_celsius', 'precipitation_mm']), 0)
FROM weather_forecast_hourly
WHERE date_time IS NOT NULL
