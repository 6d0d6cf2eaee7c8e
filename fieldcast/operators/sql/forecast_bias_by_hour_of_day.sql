-- Forecast temperature error per location, lead day and local hour of day.
WITH stg_h AS (
  SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at
  FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
),
one AS (
  SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude, weather_time
                                 ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS k
    FROM stg_h) r
  WHERE k = 1
)
SELECT f.city, f.latitude, f.longitude,
       CAST(date_diff('day', CAST(f.inserted_at AS DATE), CAST(f.weather_time AS DATE)) AS INTEGER) AS lead_day,
       CAST(hour(f.weather_time) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS pairs, avg(f.temperature - o.temperature) AS mean_error,
       avg(abs(f.temperature - o.temperature)) AS mean_abs_error
FROM forecast_5days f
JOIN one o ON f.city = o.city AND f.latitude = o.latitude AND f.longitude = o.longitude
          AND f.weather_time = o.weather_time
WHERE f.temperature IS NOT NULL AND f.weather_time IS NOT NULL AND f.inserted_at IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
