-- Runs of at least 3 consecutive heat (>= 25) or cold (<= 0) days per city and country.
WITH k AS (
  SELECT city_name, country_code, date, avg_temperature,
         CASE WHEN avg_temperature >= 25 THEN 'heat' WHEN avg_temperature <= 0 THEN 'cold' END AS kind
  FROM weather_daily
), i AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY city_name, country_code, kind ORDER BY date) AS INTEGER) AS island
  FROM k WHERE kind IS NOT NULL
)
SELECT city_name, country_code, kind, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN kind = 'heat' THEN max(avg_temperature) ELSE min(avg_temperature) END AS peak
FROM i GROUP BY city_name, country_code, kind, island HAVING count(*) >= 3
