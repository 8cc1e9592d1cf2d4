-- Current steps valid from 2025-01-20 12:00 UTC, first 200 by city, time and key.
WITH steps AS (
  SELECT * FROM weather_forecast
  QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC) = 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY city_name NULLS LAST, forecast_time, forecast_id) AS pos, *
  FROM steps WHERE forecast_time >= TIMESTAMPTZ '2025-01-20 12:00:00+00'
)
SELECT CAST(pos AS INTEGER) AS position, forecast_id, city_name, forecast_time AT TIME ZONE 'UTC' AS forecast_time,
       temperature, weather_main, weather_description, pop AS precipitation_probability, wind_speed
FROM ranked WHERE pos <= 200
