-- Seven-day moving average of the daily mean per city and country.
SELECT date, city_name, country_code, avg_temperature,
  avg(avg_temperature) OVER w AS ma_temperature, count(avg_temperature) OVER w AS value_count
FROM weather_daily
WINDOW w AS (PARTITION BY city_name, country_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
