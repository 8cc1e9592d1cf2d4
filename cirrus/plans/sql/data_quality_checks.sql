-- Readings failing each rule, with the failure rate.
WITH r AS (
  SELECT * FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), c AS (
  SELECT count(*) AS checked,
    count(*) FILTER (WHERE temperature < -60 OR temperature > 60) AS temperature_range,
    count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_range,
    count(*) FILTER (WHERE pressure < 870 OR pressure > 1085) AS pressure_range,
    count(*) FILTER (WHERE wind_speed < 0) AS wind_negative,
    count(*) FILTER (WHERE temp_min > temp_max) AS min_above_max,
    count(*) FILTER (WHERE country_code IS NULL) AS missing_country,
    count(*) FILTER (WHERE weather_main IS NULL) AS missing_condition,
    count(*) FILTER (WHERE visibility IS NULL) AS missing_visibility,
    count(*) FILTER (WHERE wind_deg IS NULL) AS missing_wind_deg,
    count(*) FILTER (WHERE dt > TIMESTAMPTZ '2025-01-20 12:00:00+00') AS future_timestamp,
    count(*) FILTER (WHERE extracted_at - dt > INTERVAL 1 HOUR) AS late_arrival
  FROM r
)
SELECT rule, failed, checked, CASE WHEN checked > 0 THEN failed / checked END AS rate
FROM c UNPIVOT (failed FOR rule IN (temperature_range, humidity_range, pressure_range, wind_negative,
  min_above_max, missing_country, missing_condition, missing_visibility, missing_wind_deg,
  future_timestamp, late_arrival))
