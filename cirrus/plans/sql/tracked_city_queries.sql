-- Distinct request texts from the raw tracked-city list.
WITH t AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
         nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country
  FROM tracked_cities
)
SELECT CASE WHEN country IS NULL THEN city ELSE city || ',' || country END AS q,
       min(city) AS city, min(country) AS country, count(*) AS entries
FROM t WHERE city <> '' GROUP BY 1
