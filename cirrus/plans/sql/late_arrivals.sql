-- Per city id and date: readings (copies once), late ones and the greatest lag in hours.
WITH r AS (SELECT DISTINCT * FROM weather_current)
SELECT id, CAST(dt AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(extracted_at) - epoch_us(dt)) / 3.6e9 > 1) AS late,
  max((epoch_us(extracted_at) - epoch_us(dt)) / 3.6e9) AS max_lag_hours
FROM r GROUP BY ALL
