-- Daily temperature, rain, wind and humidity summary per observed location-day.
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
SELECT city, latitude, longitude, CAST(weather_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS hours,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, sum(precipitation) AS total_precipitation,
       max(windspeed) AS max_windspeed, avg(humidity) AS mean_humidity
FROM one GROUP BY 1, 2, 3, 4
