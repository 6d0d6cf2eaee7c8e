-- One five-day forecast request per listed forecast location.
WITH l AS (
  SELECT DISTINCT city, latitude, longitude FROM weather_sites
  WHERE loader = 'forecast' AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT city, latitude, longitude, 'forecast' AS endpoint, CAST(NULL AS DATE) AS start_date,
       CAST(NULL AS DATE) AS end_date, CAST(5 AS INTEGER) AS forecast_days, 'temperature_2m,relative_humidity_2m,pressure_msl,windspeed_10m,cloudcover,precipitation' AS variables,
       'Africa/Cairo' AS timezone
FROM l
