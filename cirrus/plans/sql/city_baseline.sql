-- Mean daily temperature per city name over the last 90 days (from 2024-10-22).
SELECT city_name, avg(avg_temperature) AS baseline_temperature, count(*) AS days
FROM weather_daily WHERE date >= DATE '2024-10-22'
GROUP BY city_name
