-- Accepted current-weather responses for the tracked request texts.
WITH t AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
         nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country
  FROM tracked_cities
), q AS (
  SELECT DISTINCT CASE WHEN country IS NULL THEN city ELSE city || ',' || country END AS q FROM t WHERE city <> ''
)
SELECT response_id, params['q'] AS q, body, fetched_at AT TIME ZONE 'UTC' AS extracted_at, provider AS source
FROM responses
WHERE provider = 'openweathermap' AND endpoint = 'weather' AND error IS NULL AND coalesce(json_valid(body), false)
  AND params['q'] IN (SELECT q FROM q)
