-- Days touched by readings fetched since 2025-01-19 12:00 UTC, recomputed and upserted.
WITH r AS (
  SELECT * FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), touched AS (
  SELECT DISTINCT CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date FROM r
  WHERE extracted_at >= TIMESTAMPTZ '2025-01-19 12:00:00+00'
), k AS (
  SELECT r.*, CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date FROM r
  WHERE city_name IS NOT NULL AND country_code IS NOT NULL
    AND CAST(dt AT TIME ZONE 'UTC' AS DATE) IN (SELECT date FROM touched)
), modes AS (
  SELECT date, city_name, country_code, weather_main AS weather_condition
  FROM (SELECT date, city_name, country_code, weather_main, count(*) AS n
        FROM k WHERE weather_main IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY date, city_name, country_code ORDER BY n DESC, weather_main) = 1
), coords AS (
  SELECT date, city_name, country_code, latitude, longitude FROM k
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, city_name, country_code ORDER BY dt, id) = 1
), agg AS (
  SELECT date, city_name, country_code,
    avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature, max(temp_max) AS max_temperature,
    CAST(round_even(avg(humidity), 0) AS INTEGER) AS avg_humidity,
    CAST(round_even(avg(pressure), 0) AS INTEGER) AS avg_pressure,
    avg(wind_speed) AS avg_wind_speed, CAST(count(*) AS INTEGER) AS record_count
  FROM k GROUP BY date, city_name, country_code
), fresh AS (
  SELECT a.date, a.city_name, a.country_code, c.latitude, c.longitude, a.avg_temperature, a.min_temperature,
         a.max_temperature, a.avg_humidity, a.avg_pressure, CAST(0.0 AS DOUBLE) AS total_precipitation,
         a.avg_wind_speed, m.weather_condition, CAST(1.0 AS DOUBLE) AS data_quality_score, a.record_count,
         TIMESTAMP '2025-01-20 12:00:00' AS created_at
  FROM agg a
  LEFT JOIN modes m ON a.date = m.date AND a.city_name = m.city_name AND a.country_code = m.country_code
  LEFT JOIN coords c ON a.date = c.date AND a.city_name = c.city_name AND a.country_code = c.country_code
)
SELECT date, city_name, country_code, latitude, longitude, avg_temperature, min_temperature, max_temperature,
       avg_humidity, avg_pressure, total_precipitation, avg_wind_speed, weather_condition, data_quality_score,
       record_count, created_at AT TIME ZONE 'UTC' AS created_at
FROM weather_daily d
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.date = d.date AND f.city_name = d.city_name AND f.country_code = d.country_code)
UNION ALL SELECT * FROM fresh
