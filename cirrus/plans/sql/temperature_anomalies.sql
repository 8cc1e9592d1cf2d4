-- Readings at least 3 standard deviations from their city id and calendar month.
WITH r AS (
  SELECT * FROM weather_current
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
), b AS (
  SELECT id, month(dt AT TIME ZONE 'UTC') AS m, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp
  FROM r GROUP BY ALL
)
SELECT r.id, r.dt AT TIME ZONE 'UTC' AS dt, r.city_name, r.temperature, b.mean_temp, b.std_temp,
       (r.temperature - b.mean_temp) / b.std_temp AS z
FROM r JOIN b ON r.id = b.id AND month(r.dt AT TIME ZONE 'UTC') = b.m
WHERE b.std_temp > 0 AND abs((r.temperature - b.mean_temp) / b.std_temp) >= 3
