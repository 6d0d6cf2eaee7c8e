-- One request per listed daily location for 2026-12-19.
WITH l AS (
  SELECT DISTINCT city, latitude, longitude FROM weather_sites
  WHERE loader = 'daily' AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT city, latitude, longitude, 'forecast' AS endpoint, DATE '2026-12-19' AS start_date,
       DATE '2026-12-19' AS end_date, CAST(NULL AS INTEGER) AS forecast_days, 'temperature_2m,relative_humidity_2m,pressure_msl,windspeed_10m,cloudcover,precipitation' AS variables,
       'Africa/Cairo' AS timezone
FROM l
