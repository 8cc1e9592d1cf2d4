-- Cities by the variance of their latest trend values, most variable first.
WITH latest AS (
  SELECT city_name,
    first(temperature_variance ORDER BY year DESC, month DESC, country_code) FILTER (WHERE temperature_variance IS NOT NULL) AS temperature_variance,
    first(days_above_avg ORDER BY year DESC, month DESC, country_code) FILTER (WHERE days_above_avg IS NOT NULL) AS days_above_avg,
    first(days_below_avg ORDER BY year DESC, month DESC, country_code) FILTER (WHERE days_below_avg IS NOT NULL) AS days_below_avg
  FROM temperature_trends GROUP BY city_name
)
SELECT CAST(row_number() OVER (ORDER BY temperature_variance DESC NULLS LAST, city_name) AS INTEGER) AS position,
       city_name, temperature_variance, days_above_avg, days_below_avg
FROM latest
