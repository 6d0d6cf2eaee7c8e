-- Incrementally staged history: the complete, distinct raw rows.
SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity,
       pressure, cloudcover, precipitation, inserted_at
FROM hourly_weather
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
  AND weather_time IS NOT NULL
