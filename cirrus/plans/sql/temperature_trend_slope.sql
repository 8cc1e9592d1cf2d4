-- Least-squares trend of the daily mean per city and country.
WITH r AS (
  SELECT city_name, country_code, date, avg_temperature AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
  FROM weather_daily WHERE avg_temperature IS NOT NULL
)
SELECT city_name, country_code, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
  CASE WHEN min(date) < max(date) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(date) < max(date) THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY city_name, country_code
