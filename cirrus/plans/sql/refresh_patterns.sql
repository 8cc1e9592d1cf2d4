-- Days per city, calendar month and condition over the last 365 days.
SELECT city_name, country_code, CAST(month(date) AS INTEGER) AS month, weather_condition,
       CAST(count(*) AS INTEGER) AS frequency, avg(avg_temperature) AS avg_temperature,
       avg(total_precipitation) AS avg_precipitation, TIMESTAMP '2025-01-20 12:00:00' AS created_at
FROM weather_daily WHERE date >= DATE '2024-01-21'
GROUP BY ALL
