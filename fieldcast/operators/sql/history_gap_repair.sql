-- Hours missing from raw history at backfill locations that the archive's first good reply to their month holds.
WITH raw AS (
  SELECT * FROM hourly_weather UNION ALL SELECT * FROM catchup_history
),
missing AS (
  SELECT DISTINCT city, latitude, longitude, h AS weather_time, CAST(date_trunc('month', h) AS DATE) AS month
  FROM weather_sites, range(TIMESTAMP '2026-10-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) r(h)
  WHERE loader = 'backfill' AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND (city, latitude, longitude, h) NOT IN (
      SELECT (city, latitude, longitude, weather_time) FROM raw
      WHERE weather_time IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL)
),
replies AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, start_date, end_date ORDER BY reply_id) AS call
  FROM archive_replies
),
scr AS (
  SELECT q.city, q.latitude, q.longitude, q.month, call, body,
    CASE
      WHEN reply_id IS NULL OR wait_seconds > 30 OR status IS NULL THEN 'transport_error'
      WHEN status <> 200 THEN 'http_error'
      WHEN body IS NULL OR length(body) = 0 THEN 'empty_body'
      WHEN NOT coalesce(try(json_valid(body)), false) THEN 'invalid_json'
      WHEN json_type(body) <> 'OBJECT' OR json_extract(body, '$.hourly') IS NULL THEN 'no_hourly'
      WHEN json_type(body, '$.hourly') <> 'OBJECT'
        OR coalesce(json_type(body, '$.hourly.time'), 'NULL') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.temperature_2m'), 'NULL') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.relative_humidity_2m'), 'NULL') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.pressure_msl'), 'NULL') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.windspeed_10m'), 'NULL') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.cloudcover'), 'ARRAY') <> 'ARRAY'
        OR coalesce(json_type(body, '$.hourly.precipitation'), 'ARRAY') <> 'ARRAY'
        OR json_array_length(body, '$.hourly.temperature_2m') < json_array_length(body, '$.hourly.time')
        OR json_array_length(body, '$.hourly.relative_humidity_2m') < json_array_length(body, '$.hourly.time')
        OR json_array_length(body, '$.hourly.pressure_msl') < json_array_length(body, '$.hourly.time')
        OR json_array_length(body, '$.hourly.windspeed_10m') < json_array_length(body, '$.hourly.time')
        THEN 'malformed'
      ELSE 'ok'
    END AS outcome
  FROM (SELECT DISTINCT city, latitude, longitude, month FROM missing) q
  JOIN replies r ON r.latitude = q.latitude AND r.longitude = q.longitude AND r.start_date = q.month
    AND r.end_date = last_day(q.month) AND call <= 3
),
arr AS (
  SELECT city, latitude, longitude, call,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
         CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS hum,
         CAST(json_extract(body, '$.hourly.pressure_msl') AS DOUBLE[]) AS pres,
         CAST(json_extract(body, '$.hourly.windspeed_10m') AS DOUBLE[]) AS wind,
         CAST(json_extract(body, '$.hourly.cloudcover') AS DOUBLE[]) AS cloud,
         CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS rain
  FROM scr WHERE outcome = 'ok'
  QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, month ORDER BY call) = 1
),
hours AS (
  SELECT city, latitude, longitude, TRY_CAST(t[i + 1] AS TIMESTAMP) AS weather_time, i,
         temp[i + 1] AS temperature, wind[i + 1] AS windspeed, hum[i + 1] AS humidity, pres[i + 1] AS pressure,
         CASE WHEN i < coalesce(len(cloud), 0) THEN cloud[i + 1] END AS cloudcover,
         CASE WHEN i < coalesce(len(rain), 0) THEN rain[i + 1] ELSE 0.0 END AS precipitation, call
  FROM arr, range(len(t)) r(i)
)
SELECT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation,
       TIMESTAMP '2027-01-16 01:00:00' AS inserted_at, CAST(call AS INT) AS call
FROM hours JOIN missing USING (city, latitude, longitude, weather_time)
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, weather_time ORDER BY i) = 1
