-- Unbroken series of each city's readings, a new one beginning after more than two hours.
WITH t AS (
  SELECT DISTINCT id, dt FROM weather_current WHERE dt <= TIMESTAMPTZ '2025-01-20 12:00:00+00'
), b AS (
  SELECT id, dt, coalesce(dt - lag(dt) OVER w > INTERVAL 2 HOUR, false) AS breaks FROM t
  WINDOW w AS (PARTITION BY id ORDER BY dt)
), s AS (
  SELECT id, dt, sum(CAST(breaks AS INTEGER)) OVER (PARTITION BY id ORDER BY dt) AS series FROM b
), r AS (
  SELECT id, min(dt) AS session_start, max(dt) AS session_end, count(*) AS readings FROM s GROUP BY id, series
)
SELECT id, session_start, session_end, readings,
       (epoch_us(lead(session_start) OVER (PARTITION BY id ORDER BY session_start)) - epoch_us(session_end)) / 3.6e9 AS outage_hours
FROM r
