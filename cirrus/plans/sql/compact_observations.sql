-- One row per reading: its most recently fetched version.
SELECT * REPLACE (dt AT TIME ZONE 'UTC' AS dt, sunrise AT TIME ZONE 'UTC' AS sunrise,
                  sunset AT TIME ZONE 'UTC' AS sunset, extracted_at AT TIME ZONE 'UTC' AS extracted_at)
FROM weather_current
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC) = 1
