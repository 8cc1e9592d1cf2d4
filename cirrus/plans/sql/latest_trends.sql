-- Per city name, each column's first non-NULL value, newest month first, then country.
SELECT city_name,
  first(country_code ORDER BY year DESC, month DESC, country_code) FILTER (WHERE country_code IS NOT NULL) AS country_code,
  first(year ORDER BY year DESC, month DESC, country_code) FILTER (WHERE year IS NOT NULL) AS year,
  first(month ORDER BY year DESC, month DESC, country_code) FILTER (WHERE month IS NOT NULL) AS month,
  first(avg_temperature ORDER BY year DESC, month DESC, country_code) FILTER (WHERE avg_temperature IS NOT NULL) AS avg_temperature,
  first(min_temperature ORDER BY year DESC, month DESC, country_code) FILTER (WHERE min_temperature IS NOT NULL) AS min_temperature,
  first(max_temperature ORDER BY year DESC, month DESC, country_code) FILTER (WHERE max_temperature IS NOT NULL) AS max_temperature,
  first(temperature_variance ORDER BY year DESC, month DESC, country_code) FILTER (WHERE temperature_variance IS NOT NULL) AS temperature_variance,
  first(days_above_avg ORDER BY year DESC, month DESC, country_code) FILTER (WHERE days_above_avg IS NOT NULL) AS days_above_avg,
  first(days_below_avg ORDER BY year DESC, month DESC, country_code) FILTER (WHERE days_below_avg IS NOT NULL) AS days_below_avg
FROM temperature_trends
GROUP BY city_name
