-- Brute force: every point against every place's newest located observation.
WITH located AS (
  SELECT * FROM weather_current WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, extracted_at DESC) = 1
), pairs AS (
  SELECT p.point_id, c.*,
    round(2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(c.latitude - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - p.lon) / 2), 2)))), 6) AS distance_km
  FROM points p, located c WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
), best AS (
  SELECT * FROM pairs WHERE distance_km <= 50
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance_km, id) = 1
)
SELECT p.point_id, p.lat, p.lon, b.id, b.city_name, b.country_code, b.distance_km, b.temperature, b.humidity,
       b.weather_main, b.dt AT TIME ZONE 'UTC' AS dt
FROM points p LEFT JOIN best b ON p.point_id = b.point_id
