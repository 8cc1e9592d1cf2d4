-- Outlook per city key and UTC date from the city's newest issue.
WITH k AS (SELECT *, split_part(forecast_id, '_', 1) AS city FROM weather_forecast),
n AS (SELECT city, max(extracted_at) AS newest FROM k GROUP BY city),
s AS (
  SELECT k.* FROM k JOIN n ON k.city = n.city AND k.extracted_at = n.newest
  WHERE k.forecast_time >= TIMESTAMPTZ '2025-01-20 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY k.forecast_id ORDER BY k.extracted_at) = 1
), d AS (SELECT *, CAST(forecast_time AT TIME ZONE 'UTC' AS DATE) AS date FROM s),
m AS (
  SELECT city, date, weather_main FROM (
    SELECT city, date, weather_main, count(*) AS c FROM d WHERE weather_main IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY c DESC, weather_main) = 1
)
SELECT d.city, d.date, min(d.city_name) AS city_name, min(d.country_code) AS country_code, count(*) AS steps,
  min(d.temp_min) AS low, max(d.temp_max) AS high, max(d.pop) AS max_pop, sum(d.rain_3h) AS rain_mm,
  sum(d.snow_3h) AS snow_mm, any_value(m.weather_main) AS condition
FROM d LEFT JOIN m ON d.city = m.city AND d.date = m.date
GROUP BY d.city, d.date
