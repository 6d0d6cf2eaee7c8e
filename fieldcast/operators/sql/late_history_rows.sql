-- Raw history rows loaded more than 48 hours after their hour, per load and location.
SELECT inserted_at, city, latitude, longitude, CAST(count(*) AS BIGINT) AS late_rows,
       min(weather_time) AS first_hour, max(weather_time) AS last_hour,
       CAST(max(floor(epoch(inserted_at - weather_time) / 3600)) AS BIGINT) AS max_delay_hours
FROM hourly_weather
WHERE weather_time IS NOT NULL AND inserted_at > weather_time + INTERVAL 48 HOUR
GROUP BY inserted_at, city, latitude, longitude
