-- Observations on or after 2023-01-21 (730 days before 2025-01-20).
SELECT * REPLACE (dt AT TIME ZONE 'UTC' AS dt, sunrise AT TIME ZONE 'UTC' AS sunrise,
                  sunset AT TIME ZONE 'UTC' AS sunset, extracted_at AT TIME ZONE 'UTC' AS extracted_at)
FROM weather_current
WHERE CAST(dt AT TIME ZONE 'UTC' AS DATE) >= DATE '2023-01-21'
