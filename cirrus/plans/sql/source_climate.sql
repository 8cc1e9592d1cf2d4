-- Station records dated 2024-12-21 to 2025-01-20 with the response's truncation flag.
WITH c AS (
  SELECT response_id, params, fetched_at,
         json_transform(json_extract(body, '$.results'),
           '[{"station": "VARCHAR", "date": "VARCHAR", "datatype": "VARCHAR", "value": "DOUBLE", "attributes": "VARCHAR"}]') AS items
  FROM responses
  WHERE provider = 'noaa_cdo' AND endpoint = 'data' AND error IS NULL AND coalesce(json_valid(body), false)
), e AS (
  SELECT response_id, params, fetched_at, len(items) AS n, unnest(items) AS r FROM c WHERE items IS NOT NULL
)
SELECT response_id, r.station AS station_id, params['locationid'] AS location_id,
       TRY_CAST(left(r.date, 10) AS DATE) AS date, r.datatype, r.value, coalesce(r.attributes, '') AS attributes,
       fetched_at AT TIME ZONE 'UTC' AS extracted_at,
       coalesce(n = TRY_CAST(params['limit'] AS INTEGER), false) AS possibly_truncated
FROM e
WHERE TRY_CAST(left(r.date, 10) AS DATE) BETWEEN DATE '2024-12-21' AND DATE '2025-01-20'
