-- Hours with and without a reading per city id and every date of its span.
WITH r AS (
  SELECT id, dt AT TIME ZONE 'UTC' AS t FROM weather_current WHERE dt <= TIMESTAMPTZ '2025-01-20 12:00:00+00'
), d AS (
  SELECT id, CAST(t AS DATE) AS date, count(DISTINCT t) AS readings, count(DISTINCT hour(t)) AS hours_covered
  FROM r GROUP BY ALL
), span AS (
  SELECT id, min(date) AS f, max(date) AS l FROM d GROUP BY id
), cal AS (
  SELECT id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM span
)
SELECT cal.id, cal.date, coalesce(d.readings, 0) AS readings,
       CAST(coalesce(d.hours_covered, 0) AS INTEGER) AS hours_covered,
       CAST(24 - coalesce(d.hours_covered, 0) AS INTEGER) AS missing_hours
FROM cal LEFT JOIN d ON cal.id = d.id AND cal.date = d.date
