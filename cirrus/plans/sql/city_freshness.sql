-- Hours since each known location's last observation up to 2025-01-20 12:00 UTC.
WITH last AS (
  SELECT id, max(dt) AS last_dt FROM weather_current WHERE dt <= TIMESTAMPTZ '2025-01-20 12:00:00+00' GROUP BY id
)
SELECT l.id, l.city_name, l.country_code, last.last_dt AT TIME ZONE 'UTC' AS last_dt,
  (epoch_us(TIMESTAMPTZ '2025-01-20 12:00:00+00') - epoch_us(last.last_dt)) / 3.6e9 AS hours_since,
  coalesce((epoch_us(TIMESTAMPTZ '2025-01-20 12:00:00+00') - epoch_us(last.last_dt)) / 3.6e9 > 3, true) AS stale
FROM locations l LEFT JOIN last ON l.id = last.id
