-- Per city name over the last 30 days; values rounded half to even at 2 decimals.
SELECT city_name,
  round_even(avg(avg_temperature) * 100, 0) / 100 AS avg_temp,
  round_even(min(avg_temperature) * 100, 0) / 100 AS min_temp,
  round_even(max(avg_temperature) * 100, 0) / 100 AS max_temp,
  round_even(avg(avg_humidity) * 100, 0) / 100 AS avg_humidity,
  round_even(avg(avg_wind_speed) * 100, 0) / 100 AS avg_wind
FROM weather_daily
WHERE date >= DATE '2024-12-21'
GROUP BY city_name
