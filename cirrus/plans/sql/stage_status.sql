-- Stage status from table row counts.
SELECT 'Weather Ingestion' AS stage, CASE WHEN count(*) > 0 THEN 'Active' ELSE 'No data' END AS status, count(*) AS record_count FROM weather_current
UNION ALL SELECT 'Data Transformation', CASE WHEN count(*) > 0 THEN 'Active' ELSE 'Pending' END, count(*) FROM weather_daily
UNION ALL SELECT 'Analytics Generation', CASE WHEN count(*) > 0 THEN 'Active' ELSE 'Pending' END, count(*) FROM temperature_trends
