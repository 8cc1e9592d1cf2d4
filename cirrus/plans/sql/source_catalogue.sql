-- Catalogue elements in list order up to each call's limit (100 for stations, else 1000).
WITH c AS (
  SELECT response_id, endpoint,
         coalesce(TRY_CAST(params['limit'] AS INTEGER), CASE WHEN endpoint = 'stations' THEN 100 ELSE 1000 END) AS lim,
         json_transform(json_extract(body, '$.results'), '["JSON"]') AS items
  FROM responses
  WHERE provider = 'noaa_cdo' AND endpoint IN ('datasets', 'datacategories', 'stations', 'locations')
    AND error IS NULL AND coalesce(json_valid(body), false)
), e AS (
  SELECT response_id, endpoint, lim, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS position
  FROM c WHERE items IS NOT NULL
)
SELECT response_id, endpoint, CAST(position AS INTEGER) AS position, CAST(item AS VARCHAR) AS item
FROM e WHERE position < lim
