-- Daily chill totals and staged row counts per location triple and date.
WITH stg_h AS (
  SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at
  FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
)
SELECT city, latitude, longitude, CAST(weather_time AS DATE) AS date,
       CAST(greatest(sum(CASE WHEN h.temperature <= 7.2 THEN 1.0 WHEN h.temperature <= 15.0 THEN 0.5
                   WHEN h.temperature <= 26.6 THEN 0.0 WHEN h.temperature <= 27.8 THEN -0.5 ELSE -1.0 END), 0.0) AS DOUBLE) AS total_chill_units, CAST(count(*) AS BIGINT) AS hours
FROM stg_h h GROUP BY 1, 2, 3, 4
