-- Row counts of the three staging tables as rebuilt.
SELECT 'stg_hourly_weather' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
-- Complete raw history, fully identical rows merged.
SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity,
       pressure, cloudcover, precipitation, inserted_at
FROM hourly_weather
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
  AND weather_time IS NOT NULL
) t_stg_hourly_weather
UNION ALL
SELECT 'stg_forecast' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
) t_stg_forecast
UNION ALL
SELECT 'stg_locations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
-- Locations of staged history and staged forecast, numbered by name, latitude, longitude.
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
) t_stg_locations
