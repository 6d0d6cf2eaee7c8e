-- Readings, distinct hours, reloaded hours and load span per staged location-day.
WITH stg_h AS (
  SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at
  FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
),
ph AS (
  SELECT city, latitude, longitude, weather_time, count(*) AS n, min(inserted_at) AS f, max(inserted_at) AS l
  FROM stg_h GROUP BY 1, 2, 3, 4
)
SELECT city, latitude, longitude, CAST(weather_time AS DATE) AS date,
       CAST(sum(n) AS BIGINT) AS readings, CAST(count(*) AS BIGINT) AS hours,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_hours,
       min(f) AS first_load, max(l) AS last_load
FROM ph GROUP BY 1, 2, 3, 4
