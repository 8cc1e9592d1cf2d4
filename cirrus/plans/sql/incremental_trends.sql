-- Monthly statistics computed afresh from the whole daily table as it stands after the roll-up.
WITH r AS (
  SELECT *, CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), fresh AS (
  SELECT date, city_name, country_code, avg(temperature) AS avg_temperature FROM r
  WHERE city_name IS NOT NULL AND country_code IS NOT NULL
    AND date IN (SELECT date FROM r WHERE extracted_at >= TIMESTAMPTZ '2025-01-19 12:00:00+00')
  GROUP BY ALL
), whole AS (
  SELECT date, city_name, country_code, avg_temperature FROM weather_daily
  ANTI JOIN fresh USING (date, city_name, country_code)
  UNION ALL SELECT * FROM fresh
)
SELECT city_name, country_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(avg_temperature) AS days, avg(avg_temperature) AS avg_temperature, var_samp(avg_temperature) AS temperature_variance
FROM whole GROUP BY ALL
