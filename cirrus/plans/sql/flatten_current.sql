-- Accepted current-weather payloads flattened to observation rows.  A payload is accepted when every required
-- field is present with its JSON type (integers whole) and the weather list is not empty.
WITH r AS (
  SELECT * FROM responses
  WHERE provider = 'openweathermap' AND endpoint = 'weather' AND error IS NULL
    AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
), t AS (
  SELECT *,
    json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.timezone') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.name') = 'VARCHAR'
    AND json_type(body, '$.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(body, '$.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(body, '$.sys.country') = 'VARCHAR'
    AND json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(body, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(body, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(body, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(body, '$.main.pressure') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.main.humidity') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(body, '$.clouds.all') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.weather') = 'ARRAY' AND json_array_length(body, '$.weather') > 0
    AND coalesce(json_type(body, '$.visibility'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(body, '$.wind.deg'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT') AS ok
  FROM r
), fresh AS (
  SELECT CAST(body ->> '$.id' AS BIGINT) AS id, body ->> '$.name' AS city_name, body ->> '$.sys.country' AS country_code,
    CAST(body ->> '$.coord.lat' AS DOUBLE) AS latitude, CAST(body ->> '$.coord.lon' AS DOUBLE) AS longitude,
    CAST(body ->> '$.main.temp' AS DOUBLE) AS temperature, CAST(body ->> '$.main.feels_like' AS DOUBLE) AS feels_like,
    CAST(body ->> '$.main.temp_min' AS DOUBLE) AS temp_min, CAST(body ->> '$.main.temp_max' AS DOUBLE) AS temp_max,
    CAST(body ->> '$.main.pressure' AS INTEGER) AS pressure, CAST(body ->> '$.main.humidity' AS INTEGER) AS humidity,
    CAST(body ->> '$.visibility' AS INTEGER) AS visibility, CAST(body ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
    CAST(body ->> '$.wind.deg' AS INTEGER) AS wind_deg, CAST(body ->> '$.clouds.all' AS INTEGER) AS clouds_all,
    body ->> '$.weather[0].main' AS weather_main, body ->> '$.weather[0].description' AS weather_description,
    to_timestamp(CAST(body ->> '$.dt' AS BIGINT)) AS dt, CAST(body ->> '$.timezone' AS INTEGER) AS timezone,
    to_timestamp(CAST(body ->> '$.sys.sunrise' AS BIGINT)) AS sunrise, to_timestamp(CAST(body ->> '$.sys.sunset' AS BIGINT)) AS sunset,
    fetched_at AS extracted_at, provider AS source, body AS raw_json
  FROM t WHERE ok
)
SELECT * REPLACE (dt AT TIME ZONE 'UTC' AS dt, sunrise AT TIME ZONE 'UTC' AS sunrise,
                  sunset AT TIME ZONE 'UTC' AS sunset, extracted_at AT TIME ZONE 'UTC' AS extracted_at)
FROM fresh
