-- Readings of landed daily runs without a malformed response, stamped with one load time.
WITH scr AS (
  SELECT *,
    CASE
      WHEN status IS NULL THEN 'transport_error'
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
  FROM api_responses
),
good AS (
  SELECT * FROM scr s
  WHERE run_kind = 'daily' AND outcome = 'ok'
    AND run_id NOT IN (SELECT run_id FROM scr WHERE run_kind = 'daily' AND outcome = 'malformed')
), arr AS (
  SELECT city, latitude, longitude,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
         CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS hum,
         CAST(json_extract(body, '$.hourly.pressure_msl') AS DOUBLE[]) AS pres,
         CAST(json_extract(body, '$.hourly.windspeed_10m') AS DOUBLE[]) AS wind,
         CAST(json_extract(body, '$.hourly.cloudcover') AS DOUBLE[]) AS cloud,
         CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS rain
  FROM good
)
SELECT city, latitude, longitude, TRY_CAST(t[i + 1] AS TIMESTAMP) AS weather_time,
       temp[i + 1] AS temperature, wind[i + 1] AS windspeed, hum[i + 1] AS humidity, pres[i + 1] AS pressure,
       CASE WHEN i < coalesce(len(cloud), 0) THEN cloud[i + 1] END AS cloudcover,
       CASE WHEN i < coalesce(len(rain), 0) THEN rain[i + 1] ELSE 0.0 END AS precipitation,
       TIMESTAMP '2027-01-01 01:00:00' AS inserted_at
FROM arr, range(len(t)) r(i)
