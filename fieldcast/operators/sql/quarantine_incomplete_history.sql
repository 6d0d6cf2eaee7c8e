-- Raw history rows missing a required measure, naming what is missing.
SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at,
       concat_ws(',', CASE WHEN temperature IS NULL THEN 'temperature' END,
                      CASE WHEN humidity IS NULL THEN 'humidity' END,
                      CASE WHEN windspeed IS NULL THEN 'windspeed' END,
                      CASE WHEN weather_time IS NULL THEN 'weather_time' END) AS missing
FROM hourly_weather
WHERE temperature IS NULL OR humidity IS NULL OR windspeed IS NULL OR weather_time IS NULL
