-- History keyed by location and hour after merging every load: latest load wins.
SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure,
       cloudcover, precipitation, inserted_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city, latitude, longitude, weather_time
      ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rn
  FROM (
    SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity,
           pressure, cloudcover, precipitation, inserted_at
    FROM hourly_weather
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
      AND weather_time IS NOT NULL) s
) r
WHERE rn = 1
