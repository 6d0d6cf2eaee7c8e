-- Landed requests per city and load outcome.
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
)
SELECT city, outcome, CAST(count(*) AS BIGINT) AS requests FROM scr GROUP BY city, outcome
