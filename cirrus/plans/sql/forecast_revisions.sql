-- Per forecast key: issues, first and last temperature, revision and spread.  Of several rows of
-- one issue the one with the lowest temperature counts.
WITH issues AS (
  SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at) AS first,
            row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC) AS last
  FROM (
    SELECT * FROM weather_forecast
    QUALIFY row_number() OVER (PARTITION BY forecast_id, extracted_at
                               ORDER BY temperature NULLS FIRST, city_name NULLS FIRST, forecast_time) = 1
  )
)
SELECT forecast_id,
  max(city_name) FILTER (last = 1) AS city_name,
  max(forecast_time) FILTER (last = 1) AT TIME ZONE 'UTC' AS forecast_time,
  count(*) AS issues,
  max(temperature) FILTER (first = 1) AS first_temperature,
  max(temperature) FILTER (last = 1) AS last_temperature,
  max(temperature) FILTER (last = 1) - max(temperature) FILTER (first = 1) AS revision,
  max(temperature) - min(temperature) AS spread
FROM issues GROUP BY forecast_id
