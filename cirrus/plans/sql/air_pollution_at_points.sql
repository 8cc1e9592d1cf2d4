-- Newest air-quality payload requested for exactly each point's coordinates.
WITH a AS (
  SELECT TRY_CAST(params['lat'] AS DOUBLE) AS lat, TRY_CAST(params['lon'] AS DOUBLE) AS lon,
         response_id, body, fetched_at
  FROM responses
  WHERE endpoint = 'air_pollution' AND error IS NULL AND coalesce(json_valid(body), false)
), n AS (
  SELECT * FROM a WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT p.point_id, p.lat, p.lon, n.response_id, n.body, n.fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM points p LEFT JOIN n ON p.lat = n.lat AND p.lon = n.lon
