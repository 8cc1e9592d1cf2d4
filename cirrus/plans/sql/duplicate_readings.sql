-- Readings stored more than once.
WITH g AS (
  SELECT id, dt, count(*) AS stored_rows, count(DISTINCT extracted_at) AS versions,
         count(DISTINCT temperature) AS temperatures, max(extracted_at) AS latest_extracted_at
  FROM weather_current GROUP BY id, dt HAVING count(*) > 1
), d AS (
  SELECT id, dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM weather_current) GROUP BY id, dt
)
SELECT g.id, g.dt AT TIME ZONE 'UTC' AS dt, g.stored_rows, g.versions, g.stored_rows - d.distinct_rows AS exact_copies,
       g.temperatures, g.latest_extracted_at AT TIME ZONE 'UTC' AS latest_extracted_at
FROM g JOIN d ON g.id = d.id AND g.dt = d.dt
