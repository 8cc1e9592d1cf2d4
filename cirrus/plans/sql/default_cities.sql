-- The three city names with the most recent daily rows in the last 30 days.
WITH latest AS (
  SELECT city_name, max(date) AS latest_date FROM weather_daily
  WHERE date >= DATE '2024-12-21' GROUP BY city_name
)
SELECT CAST(row_number() OVER (ORDER BY latest_date DESC, city_name) AS INTEGER) AS position, city_name, latest_date
FROM latest
QUALIFY position <= 3
