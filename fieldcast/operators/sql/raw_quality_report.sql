-- Rows, incomplete rows, repeated rows, locations and hours per raw table and load.
SELECT 'hourly_weather' AS table_name, inserted_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN temperature IS NULL OR humidity IS NULL OR windspeed IS NULL OR weather_time IS NULL
                     THEN 1 ELSE 0 END) AS BIGINT) AS incomplete,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at FROM hourly_weather d
                         WHERE d.inserted_at IS NOT DISTINCT FROM x.inserted_at)) AS BIGINT) AS repeated,
       CAST((SELECT count(*) FROM (SELECT DISTINCT city, latitude, longitude FROM hourly_weather d
                         WHERE d.inserted_at IS NOT DISTINCT FROM x.inserted_at)) AS BIGINT) AS locations,
       min(weather_time) AS first_hour, max(weather_time) AS last_hour
FROM hourly_weather x GROUP BY inserted_at
UNION ALL

SELECT 'forecast_5days' AS table_name, inserted_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN temperature IS NULL OR humidity IS NULL OR windspeed IS NULL OR weather_time IS NULL
                     THEN 1 ELSE 0 END) AS BIGINT) AS incomplete,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at FROM forecast_5days d
                         WHERE d.inserted_at IS NOT DISTINCT FROM x.inserted_at)) AS BIGINT) AS repeated,
       CAST((SELECT count(*) FROM (SELECT DISTINCT city, latitude, longitude FROM forecast_5days d
                         WHERE d.inserted_at IS NOT DISTINCT FROM x.inserted_at)) AS BIGINT) AS locations,
       min(weather_time) AS first_hour, max(weather_time) AS last_hour
FROM forecast_5days x GROUP BY inserted_at
