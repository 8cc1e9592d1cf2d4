-- City names offered by the daily, forecast and pattern views.
SELECT DISTINCT 'daily' AS view, city_name FROM weather_daily WHERE city_name IS NOT NULL
UNION ALL SELECT DISTINCT 'forecast', city_name FROM weather_forecast WHERE city_name IS NOT NULL
UNION ALL SELECT DISTINCT 'patterns', city_name FROM weather_daily WHERE city_name IS NOT NULL AND date >= DATE '2024-01-21'
