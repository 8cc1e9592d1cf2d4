-- Raw observations rolled up to days, then to monthly statistics of the last 90 days.
WITH r AS (
  SELECT * FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), daily AS (
  SELECT CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date, city_name, country_code,
         avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature, max(temp_max) AS max_temperature
  FROM r WHERE city_name IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, avg(avg_temperature) OVER (PARTITION BY city_name) AS baseline
  FROM daily WHERE date >= DATE '2024-10-22'
)
SELECT city_name, country_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  avg(avg_temperature) AS avg_temperature, min(min_temperature) AS min_temperature,
  max(max_temperature) AS max_temperature, var_samp(avg_temperature) AS temperature_variance,
  CAST(count(*) FILTER (WHERE avg_temperature > baseline) AS INTEGER) AS days_above_avg,
  CAST(count(*) FILTER (WHERE avg_temperature < baseline) AS INTEGER) AS days_below_avg,
  TIMESTAMP '2025-01-20 12:00:00' AS created_at
FROM w GROUP BY ALL
