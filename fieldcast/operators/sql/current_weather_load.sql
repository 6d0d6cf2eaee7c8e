-- Decoded current-weather snapshots, one per snapshot id.
WITH cw AS (
  SELECT DISTINCT snapshot_id, latitude, longitude, status, body, fetched_at FROM weather_snapshots
), d AS (
  SELECT snapshot_id AS id, latitude, longitude,
         TRY_CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS wind_speed,
         TRY_CAST(json_extract(body, '$.current_weather.winddirection') AS INTEGER) AS wind_direction,
         TRY_CAST(json_extract(body, '$.current_weather.weathercode') AS INTEGER) AS weather_code,
         TRY_CAST(json_extract_string(body, '$.current_weather.time') AS TIMESTAMP) AS weather_time,
         TIMESTAMP '2027-01-01 01:00:00' AS created_at
  FROM cw
  WHERE status = 200 AND coalesce(try(json_valid(body)), false)
    AND json_type(body, '$.current_weather') = 'OBJECT'
)
SELECT id, temperature, wind_speed, wind_direction, weather_code, weather_time, created_at FROM d
