-- Condition x month matrix for the first preselected city (most recent daily row in the last 30 days).
WITH city AS (
  SELECT city_name FROM (
    SELECT city_name, max(date) AS latest_date FROM weather_daily WHERE date >= DATE '2024-12-21' GROUP BY city_name)
  ORDER BY latest_date DESC, city_name LIMIT 1
), counts AS (
  SELECT country_code, month(date) AS month, weather_condition, count(*) AS frequency
  FROM weather_daily
  WHERE date >= DATE '2024-01-21' AND weather_condition IS NOT NULL AND city_name = (SELECT city_name FROM city)
  GROUP BY ALL
), cell AS (
  SELECT weather_condition, month, avg(frequency) AS f FROM counts GROUP BY ALL
)
SELECT weather_condition,
  coalesce(max(f) FILTER (WHERE month = 1), 0)::DOUBLE AS m01, coalesce(max(f) FILTER (WHERE month = 2), 0)::DOUBLE AS m02,
  coalesce(max(f) FILTER (WHERE month = 3), 0)::DOUBLE AS m03, coalesce(max(f) FILTER (WHERE month = 4), 0)::DOUBLE AS m04,
  coalesce(max(f) FILTER (WHERE month = 5), 0)::DOUBLE AS m05, coalesce(max(f) FILTER (WHERE month = 6), 0)::DOUBLE AS m06,
  coalesce(max(f) FILTER (WHERE month = 7), 0)::DOUBLE AS m07, coalesce(max(f) FILTER (WHERE month = 8), 0)::DOUBLE AS m08,
  coalesce(max(f) FILTER (WHERE month = 9), 0)::DOUBLE AS m09, coalesce(max(f) FILTER (WHERE month = 10), 0)::DOUBLE AS m10,
  coalesce(max(f) FILTER (WHERE month = 11), 0)::DOUBLE AS m11, coalesce(max(f) FILTER (WHERE month = 12), 0)::DOUBLE AS m12
FROM cell GROUP BY weather_condition
