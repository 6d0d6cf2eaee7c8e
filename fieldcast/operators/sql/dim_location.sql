-- Location dimension: the numbered staged locations.
WITH h AS (
  SELECT DISTINCT city, latitude, longitude FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
), f AS (
  SELECT DISTINCT city, latitude, longitude FROM forecast_5days
  WHERE temperature IS NOT NULL
    AND weather_time >= TIMESTAMP '2026-12-20 00:00:00'
    AND weather_time < TIMESTAMP '2026-12-25 00:00:00'
), u AS (SELECT * FROM h UNION SELECT * FROM f)
SELECT CAST(row_number() OVER (ORDER BY city ASC NULLS LAST, latitude ASC NULLS LAST,
                                longitude ASC NULLS LAST) AS BIGINT) AS location_id,
       city AS location_name, latitude, longitude
FROM u
