-- Archived payloads with their kind, ingest date and landing file name.
WITH a AS (
  SELECT *, CASE WHEN provider = 'openweathermap' AND endpoint = 'weather' THEN 'current_weather'
                 WHEN provider = 'openweathermap' AND endpoint = 'forecast' THEN 'forecast'
                 WHEN provider = 'noaa_cdo' AND endpoint = 'data' THEN 'noaa_climate' END AS kind
  FROM responses WHERE error IS NULL AND coalesce(json_valid(body), false)
)
SELECT response_id, kind, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
  CASE WHEN kind = 'noaa_climate' THEN 'noaa_climate_' || params['startdate'] || '_' || params['enddate'] || '.json'
       ELSE kind || '_' || split_part(params['q'], ',', 1) || '_' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.json'
  END AS file_name,
  body
FROM a WHERE kind IS NOT NULL
