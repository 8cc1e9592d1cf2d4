-- Newest observation per city name (NULL names form one group).
SELECT city_name, country_code, temperature, feels_like, humidity, pressure, wind_speed,
       weather_main, weather_description, dt AT TIME ZONE 'UTC' AS dt
FROM weather_current
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY dt DESC, extracted_at DESC, id ASC) = 1
