-- Latest usable forecast revision per location-hour from 2026-12-20 00:00 for five days.
SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure,
       cloudcover, precipitation, inserted_at, CAST(rn AS BIGINT) AS rn
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city, latitude, longitude, weather_time
      ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rn
  FROM forecast_5days
  WHERE temperature IS NOT NULL
    AND weather_time >= TIMESTAMP '2026-12-20 00:00:00'
    AND weather_time < TIMESTAMP '2026-12-25 00:00:00'
) r
WHERE rn = 1
