-- What loading the landed station records does to the stored ones.
WITH c AS (
  SELECT fetched_at, json_transform(json_extract(body, '$.results'), '["JSON"]') AS items
  FROM responses
  WHERE provider = 'noaa_cdo' AND endpoint = 'data' AND error IS NULL AND coalesce(json_valid(body), false)
), e AS (
  SELECT fetched_at, unnest(items) AS item FROM c WHERE items IS NOT NULL
), fresh AS (
  SELECT item ->> 'station' || '_' || (item ->> 'date') || '_' || (item ->> 'datatype') AS record_id,
         item ->> 'station' AS station_id, TRY_CAST(left(item ->> 'date', 10) AS DATE) AS date,
         item ->> 'datatype' AS datatype, CAST(item ->> 'value' AS DOUBLE) AS value,
         coalesce(item ->> 'attributes', '') AS attributes, fetched_at
  FROM e QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetched_at DESC) = 1
), old AS (
  SELECT * FROM climate_data QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
), j AS (
  SELECT f.*, o.value AS old_value, o.attributes AS old_attributes,
         CASE WHEN o.record_id IS NULL THEN 'inserted'
              WHEN f.fetched_at > o.extracted_at AND (f.value IS DISTINCT FROM o.value OR f.attributes IS DISTINCT FROM o.attributes)
              THEN 'changed' ELSE 'unchanged' END AS change
  FROM fresh f LEFT JOIN old o USING (record_id)
)
SELECT record_id, station_id, date, datatype, change, old_value,
       CASE change WHEN 'unchanged' THEN old_value ELSE value END AS new_value, old_attributes,
       CASE change WHEN 'unchanged' THEN old_attributes ELSE attributes END AS new_attributes
FROM j
