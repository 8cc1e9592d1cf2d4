-- Monthly statistics of the last 90 days upserted into the stored trend table.
WITH w AS (
  SELECT *, avg(avg_temperature) OVER (PARTITION BY city_name) AS baseline
  FROM weather_daily WHERE date >= DATE '2024-10-22'
), fresh AS (
  SELECT city_name, country_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    avg(avg_temperature) AS avg_temperature, min(min_temperature) AS min_temperature,
    max(max_temperature) AS max_temperature, var_samp(avg_temperature) AS temperature_variance,
    CAST(count(*) FILTER (WHERE avg_temperature > baseline) AS INTEGER) AS days_above_avg,
    CAST(count(*) FILTER (WHERE avg_temperature < baseline) AS INTEGER) AS days_below_avg,
    TIMESTAMP '2025-01-20 12:00:00' AS created_at
  FROM w GROUP BY ALL
)
SELECT city_name, country_code, year, month, avg_temperature, min_temperature, max_temperature,
       temperature_variance, days_above_avg, days_below_avg, created_at AT TIME ZONE 'UTC' AS created_at
FROM temperature_trends t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.city_name = t.city_name AND f.country_code = t.country_code
                  AND f.year = t.year AND f.month = t.month)
UNION ALL SELECT * FROM fresh
