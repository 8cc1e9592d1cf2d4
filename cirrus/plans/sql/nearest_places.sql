-- The three nearest known places of each point, by comparing it with all of them.
WITH p AS (
  SELECT point_id, lat, lon, id, city_name, country_code,
         round(2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))), 6) AS distance_km
  FROM points LEFT JOIN locations ON lat IS NOT NULL AND lon IS NOT NULL
)
SELECT point_id, lat, lon,
       CASE WHEN id IS NOT NULL THEN CAST(row_number() OVER w AS INTEGER) END AS rank,
       id, city_name, country_code, distance_km
FROM p
WINDOW w AS (PARTITION BY point_id ORDER BY distance_km, id)
QUALIFY row_number() OVER w <= 3
