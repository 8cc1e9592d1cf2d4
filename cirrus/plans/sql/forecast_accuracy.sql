-- Steps valid by 2025-01-20 12:00 UTC paired with the nearest reading within 90 minutes.
WITH r AS (
  SELECT * FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), s AS (
  SELECT DISTINCT * FROM weather_forecast WHERE forecast_time <= TIMESTAMPTZ '2025-01-20 12:00:00+00'
), p AS (
  SELECT s.*, CAST(split_part(s.forecast_id, '_', 1) AS BIGINT) AS cid, r.temperature AS observed,
    row_number() OVER (PARTITION BY s.forecast_id, s.extracted_at, s.temperature, s.raw_json, s.city_name, s.pop
                       ORDER BY abs(epoch_us(r.dt) - epoch_us(s.forecast_time)), r.dt) AS k
  FROM s JOIN r ON r.id = CAST(split_part(s.forecast_id, '_', 1) AS BIGINT)
   AND r.temperature IS NOT NULL
   AND abs(epoch_us(r.dt) - epoch_us(s.forecast_time)) <= 5400000000
)
SELECT cid AS id, CAST(floor((epoch_us(forecast_time) - epoch_us(extracted_at)) / 86400000000.0) AS INTEGER) AS lead_day,
       count(*) AS pairs, avg(abs(temperature - observed)) AS mae, avg(temperature - observed) AS bias
FROM p WHERE k = 1 GROUP BY ALL
