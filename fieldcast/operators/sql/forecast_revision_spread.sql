-- Temperature spread of each forecast location-hour across its revisions.
SELECT city, latitude, longitude, weather_time, CAST(count(*) AS BIGINT) AS revisions,
       CAST(count(DISTINCT inserted_at) AS BIGINT) AS loads, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, max(temperature) - min(temperature) AS spread
FROM forecast_5days
WHERE temperature IS NOT NULL AND weather_time IS NOT NULL
GROUP BY city, latitude, longitude, weather_time
HAVING count(*) >= 2
