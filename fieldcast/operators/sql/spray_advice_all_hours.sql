-- Spraying advice on the best-known forecast of every location-hour.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude, weather_time ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS k
  FROM forecast_5days WHERE temperature IS NOT NULL AND weather_time IS NOT NULL
)
SELECT city, latitude, longitude, weather_time, inserted_at, windspeed, precipitation,
       CASE
      WHEN windspeed IS NULL THEN 'unknown'
      WHEN windspeed > 15 THEN 'strictly_forbidden'
      WHEN windspeed > 10 THEN 'not_preferred'
      WHEN precipitation IS NULL THEN 'not_preferred'
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'ideal'
      WHEN windspeed <= 6 AND precipitation <= 1 THEN 'caution'
      WHEN precipitation = 0 THEN 'caution'
      WHEN precipitation <= 1 THEN 'conditional'
      WHEN precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS spray_class, CASE
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'best'
      WHEN windspeed > 15 THEN 'high_wind'
      WHEN precipitation > 5 THEN 'heavy_rain'
      ELSE 'assess' END AS reason
FROM r WHERE k = 1
