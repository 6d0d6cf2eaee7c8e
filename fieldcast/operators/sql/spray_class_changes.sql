-- Forecast location-hours whose spray class differs between first and latest revision.
WITH r AS (
  SELECT *, CASE
      WHEN windspeed IS NULL THEN 'unknown'
      WHEN windspeed > 15 THEN 'strictly_forbidden'
      WHEN windspeed > 10 THEN 'not_preferred'
      WHEN precipitation IS NULL THEN 'not_preferred'
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'ideal'
      WHEN windspeed <= 6 AND precipitation <= 1 THEN 'caution'
      WHEN precipitation = 0 THEN 'caution'
      WHEN precipitation <= 1 THEN 'conditional'
      WHEN precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS cls,
         row_number() OVER (PARTITION BY city, latitude, longitude, weather_time ORDER BY inserted_at ASC NULLS LAST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rf,
         row_number() OVER (PARTITION BY city, latitude, longitude, weather_time ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rl,
         count(DISTINCT inserted_at) OVER (PARTITION BY city, latitude, longitude, weather_time) AS revs
  FROM forecast_5days
  WHERE temperature IS NOT NULL AND weather_time IS NOT NULL AND inserted_at IS NOT NULL
)
SELECT a.city, a.latitude, a.longitude, a.weather_time, a.cls AS first_class, b.cls AS latest_class,
       CAST(a.revs AS BIGINT) AS revisions
FROM r a JOIN r b ON a.city = b.city AND a.latitude = b.latitude AND a.longitude = b.longitude
                 AND a.weather_time = b.weather_time AND b.rl = 1
WHERE a.rf = 1 AND a.revs >= 2 AND a.cls <> b.cls
