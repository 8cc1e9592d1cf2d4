-- Daily rows of the last 30 days before 2025-01-20, newest first.
SELECT CAST(row_number() OVER (ORDER BY date DESC, city_name, country_code) AS INTEGER) AS position,
       date, city_name, country_code, avg_temperature, min_temperature, max_temperature,
       avg_humidity, avg_pressure, avg_wind_speed, weather_condition
FROM weather_daily
WHERE date >= DATE '2024-12-21'
