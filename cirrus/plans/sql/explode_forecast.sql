-- Accepted forecast payloads exploded into one row per step.  One bad step rejects its
-- whole payload.
WITH r AS (
  SELECT * FROM responses
  WHERE provider = 'openweathermap' AND endpoint = 'forecast' AND error IS NULL
    AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.city.id') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.city.name') = 'VARCHAR'
    AND json_type(body, '$.city.country') = 'VARCHAR'
    AND json_type(body, '$.city.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(body, '$.city.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(body, '$.list') = 'ARRAY'
), s AS (
  SELECT r.response_id, r.body, r.fetched_at, r.provider, unnest(json_transform(json_extract(r.body, '$.list'), '["JSON"]')) AS item
  FROM r
), checked AS (
  SELECT *,
    json_type(item) = 'OBJECT'
    AND json_type(item, '$.dt') IN ('UBIGINT', 'BIGINT')
    AND json_type(item, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(item, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(item, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(item, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(item, '$.main.pressure') IN ('UBIGINT', 'BIGINT') AND json_type(item, '$.main.humidity') IN ('UBIGINT', 'BIGINT')
    AND json_type(item, '$.weather') = 'ARRAY' AND json_array_length(item, '$.weather') > 0
    AND json_type(item, '$.clouds.all') IN ('UBIGINT', 'BIGINT') AND json_type(item, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(item, '$.visibility'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(item, '$.wind.deg'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(item, '$.pop'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(item, '$.rain."3h"'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(item, '$.snow."3h"'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') AS ok
  FROM s
), good AS (
  SELECT * FROM checked WHERE response_id NOT IN (SELECT response_id FROM checked WHERE NOT coalesce(ok, false))
), fresh AS (
  SELECT (body ->> '$.city.id') || '_' || (item ->> '$.dt') AS forecast_id,
    body ->> '$.city.name' AS city_name, body ->> '$.city.country' AS country_code,
    CAST(body ->> '$.city.coord.lat' AS DOUBLE) AS latitude, CAST(body ->> '$.city.coord.lon' AS DOUBLE) AS longitude,
    to_timestamp(CAST(item ->> '$.dt' AS BIGINT)) AS forecast_time,
    CAST(item ->> '$.main.temp' AS DOUBLE) AS temperature, CAST(item ->> '$.main.feels_like' AS DOUBLE) AS feels_like,
    CAST(item ->> '$.main.temp_min' AS DOUBLE) AS temp_min, CAST(item ->> '$.main.temp_max' AS DOUBLE) AS temp_max,
    CAST(item ->> '$.main.pressure' AS INTEGER) AS pressure, CAST(item ->> '$.main.humidity' AS INTEGER) AS humidity,
    item ->> '$.weather[0].main' AS weather_main, item ->> '$.weather[0].description' AS weather_description,
    CAST(item ->> '$.clouds.all' AS INTEGER) AS clouds_all, CAST(item ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
    CAST(item ->> '$.wind.deg' AS INTEGER) AS wind_deg, CAST(item ->> '$.visibility' AS INTEGER) AS visibility,
    coalesce(CAST(item ->> '$.pop' AS DOUBLE), 0.0) AS pop,
    coalesce(CAST(item ->> '$.rain."3h"' AS DOUBLE), 0.0) AS rain_3h,
    coalesce(CAST(item ->> '$.snow."3h"' AS DOUBLE), 0.0) AS snow_3h,
    fetched_at AS extracted_at, provider AS source, CAST(item AS VARCHAR) AS raw_json
  FROM good
)
SELECT * REPLACE (forecast_time AT TIME ZONE 'UTC' AS forecast_time, extracted_at AT TIME ZONE 'UTC' AS extracted_at)
FROM fresh
