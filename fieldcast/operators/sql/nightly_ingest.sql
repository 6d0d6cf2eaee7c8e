-- Readings that fourteen nights of requests append to the raw tables.
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2027-01-02', DATE '2027-01-16', INTERVAL 1 DAY) r(d)),
requests AS (
  SELECT DISTINCT night, loader, city, latitude, longitude,
         CASE WHEN loader = 'daily' THEN night - 1 END AS day, CASE WHEN loader = 'forecast' THEN 5 END AS days
  FROM weather_sites, nights
  WHERE loader IN ('daily', 'forecast') AND latitude IS NOT NULL AND longitude IS NOT NULL
),
replies AS (
  SELECT * FROM service_replies
  QUALIFY row_number() OVER (PARTITION BY asked_on, endpoint, latitude, longitude, start_date, end_date, forecast_days
                             ORDER BY reply_id) = 1
),
scr AS (
  SELECT q.night, q.loader, q.city, q.latitude, q.longitude, body,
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
  FROM requests q
  LEFT JOIN replies r ON r.asked_on = q.night AND r.endpoint = 'forecast' AND r.latitude = q.latitude
    AND r.longitude = q.longitude AND r.start_date IS NOT DISTINCT FROM q.day
    AND r.end_date IS NOT DISTINCT FROM q.day AND r.forecast_days IS NOT DISTINCT FROM q.days
),
arr AS (
  SELECT night, loader, city, latitude, longitude,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
         CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS hum,
         CAST(json_extract(body, '$.hourly.pressure_msl') AS DOUBLE[]) AS pres,
         CAST(json_extract(body, '$.hourly.windspeed_10m') AS DOUBLE[]) AS wind,
         CAST(json_extract(body, '$.hourly.cloudcover') AS DOUBLE[]) AS cloud,
         CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) AS rain
  FROM scr
  WHERE outcome = 'ok'
    AND (night, loader) NOT IN (SELECT (night, loader) FROM scr WHERE outcome = 'malformed')
)
SELECT city, latitude, longitude, TRY_CAST(t[i + 1] AS TIMESTAMP) AS weather_time,
       temp[i + 1] AS temperature, wind[i + 1] AS windspeed, hum[i + 1] AS humidity, pres[i + 1] AS pressure,
       CASE WHEN i < coalesce(len(cloud), 0) THEN cloud[i + 1] END AS cloudcover,
       CASE WHEN i < coalesce(len(rain), 0) THEN rain[i + 1] ELSE 0.0 END AS precipitation,
       night + INTERVAL 1 HOUR AS inserted_at,
       CASE loader WHEN 'daily' THEN 'history' ELSE 'forecast' END AS target
FROM arr, range(len(t)) r(i)
