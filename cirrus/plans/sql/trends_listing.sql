-- The trend table, newest month first.
SELECT CAST(row_number() OVER (ORDER BY year DESC, month DESC, city_name, country_code) AS INTEGER) AS position,
       city_name, country_code, year, month, avg_temperature, min_temperature, max_temperature,
       temperature_variance, days_above_avg, days_below_avg
FROM temperature_trends
