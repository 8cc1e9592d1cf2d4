-- Stored rows per layer table.
SELECT 'raw' AS layer, 'weather_current' AS table_name, count(*) AS record_count FROM weather_current
UNION ALL SELECT 'clean', 'weather_daily', count(*) FROM weather_daily
UNION ALL SELECT 'analytics', 'temperature_trends', count(*) FROM temperature_trends
