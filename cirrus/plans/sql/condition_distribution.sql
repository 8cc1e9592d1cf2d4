-- Days per city name and condition over the last 30 days.
SELECT city_name, weather_condition, count(*) AS days
FROM weather_daily
WHERE date >= DATE '2024-12-21' AND city_name IS NOT NULL AND weather_condition IS NOT NULL
GROUP BY city_name, weather_condition
