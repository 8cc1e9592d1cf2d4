-- Station responses holding exactly their record limit.
WITH r AS (
  SELECT response_id, endpoint, params,
         coalesce(TRY_CAST(params['limit'] AS INTEGER), 1000) AS record_limit,
         json_array_length(json_extract(body, '$.results')) AS record_count
  FROM responses
  WHERE provider = 'noaa_cdo' AND error IS NULL AND coalesce(json_valid(body), false)
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'
)
SELECT response_id, endpoint, params['stationid'] AS station_id, params['datatypeid'] AS datatype,
       params['startdate'] AS start_date, params['enddate'] AS end_date,
       CAST(record_limit AS INTEGER) AS record_limit, CAST(record_count AS INTEGER) AS record_count
FROM r WHERE record_count = record_limit
