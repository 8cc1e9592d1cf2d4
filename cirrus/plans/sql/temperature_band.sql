-- Band outline per city name over the last 30 days: maxima newest first, then minima back.
WITH w AS (
  SELECT city_name, date, max_temperature, min_temperature,
         row_number() OVER (PARTITION BY city_name ORDER BY date DESC, country_code) - 1 AS k,
         count(*) OVER (PARTITION BY city_name) AS n
  FROM weather_daily WHERE date >= DATE '2024-12-21'
)
SELECT city_name, CAST(k AS INTEGER) AS point, date, max_temperature AS value FROM w
UNION ALL
SELECT city_name, CAST(2 * n - 1 - k AS INTEGER), date, min_temperature FROM w
