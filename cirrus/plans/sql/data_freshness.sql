-- Newest record time and row count per table.
SELECT 'Current Weather' AS data_type, max(dt) AT TIME ZONE 'UTC' AS latest_record, count(*) AS record_count FROM weather_current
UNION ALL SELECT 'Daily Weather', CAST(max(date) AS TIMESTAMP), count(*) FROM weather_daily
UNION ALL SELECT 'Weather Forecast', max(forecast_time) AT TIME ZONE 'UTC', count(*) FROM weather_forecast
