-- Best-known revision of every location-hour of the forecast log, with competing row count.
SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure,
       cloudcover, precipitation, inserted_at, CAST(revisions AS BIGINT) AS revisions
FROM (
  SELECT *, count(*) OVER (PARTITION BY city, latitude, longitude, weather_time) AS revisions,
         row_number() OVER (
      PARTITION BY city, latitude, longitude, weather_time
      ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rn
  FROM forecast_5days
  WHERE temperature IS NOT NULL AND weather_time IS NOT NULL
) r
WHERE rn = 1
