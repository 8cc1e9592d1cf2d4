-- The shown upcoming steps within each city's first five forecast dates.
WITH steps AS (
  SELECT * FROM weather_forecast
  QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC) = 1
), shown AS (
  SELECT * FROM steps WHERE forecast_time >= TIMESTAMPTZ '2025-01-20 12:00:00+00'
  QUALIFY row_number() OVER (ORDER BY city_name NULLS LAST, forecast_time, forecast_id) <= 200
), dated AS (
  SELECT *, CAST(forecast_time AT TIME ZONE 'UTC' AS DATE) AS date FROM shown
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY city_name ORDER BY date) AS day_rank FROM dated
)
SELECT forecast_id, city_name, date, CAST(day_rank AS INTEGER) AS day_rank,
       strftime(forecast_time AT TIME ZONE 'UTC', '%H:%M') AS time, temperature, weather_description,
       CAST(round_even(pop * 100, 0) AS INTEGER) AS rain_percent
FROM ranked WHERE day_rank <= 5
