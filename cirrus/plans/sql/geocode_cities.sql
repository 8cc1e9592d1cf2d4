-- The first known location per requested name (country must match when given).
WITH m AS (
  SELECT p.request_id, l.id, l.city_name, l.country_code, l.latitude, l.longitude,
         row_number() OVER (PARTITION BY p.request_id ORDER BY l.country_code, l.id) AS rank
  FROM place_names p JOIN locations l
    ON l.city_name = p.city AND (p.country IS NULL OR l.country_code = p.country)
)
SELECT p.request_id, p.city, p.country, CAST(m.rank AS INTEGER) AS rank, m.id, m.city_name, m.country_code,
       m.latitude, m.longitude
FROM place_names p LEFT JOIN m ON p.request_id = m.request_id AND m.rank <= 1
