-- Landed station-data payloads as one row per daily record.
WITH c AS (
  SELECT response_id, params, fetched_at, provider,
         json_transform(json_extract(body, '$.results'), '["JSON"]') AS items
  FROM responses
  WHERE provider = 'noaa_cdo' AND endpoint = 'data' AND error IS NULL AND coalesce(json_valid(body), false)
), e AS (
  SELECT params, fetched_at, provider, unnest(items) AS item FROM c WHERE items IS NOT NULL
), fresh AS (
  SELECT item ->> 'station' || '_' || (item ->> 'date') || '_' || (item ->> 'datatype') AS record_id,
         item ->> 'station' AS station_id, params['locationid'] AS location_id,
         TRY_CAST(left(item ->> 'date', 10) AS DATE) AS date, item ->> 'datatype' AS datatype,
         CAST(item ->> 'value' AS DOUBLE) AS value, coalesce(item ->> 'attributes', '') AS attributes,
         fetched_at AS extracted_at, provider AS source, CAST(item AS VARCHAR) AS raw_json
  FROM e
)
SELECT * REPLACE (extracted_at AT TIME ZONE 'UTC' AS extracted_at) FROM fresh
