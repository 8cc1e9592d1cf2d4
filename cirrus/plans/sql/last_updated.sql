-- Newest observation time overall.
SELECT max(dt) AT TIME ZONE 'UTC' AS last_updated,
       strftime(max(dt) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS last_updated_text
FROM weather_current
