-- One archive request per listed backfill location and month of 2026.
WITH l AS (
  SELECT DISTINCT city, latitude, longitude FROM weather_sites
  WHERE loader = 'backfill' AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT city, latitude, longitude, 'archive' AS endpoint, CAST(m AS DATE) AS start_date,
       CAST(last_day(m) AS DATE) AS end_date, CAST(NULL AS INTEGER) AS forecast_days, 'temperature_2m,relative_humidity_2m,pressure_msl,windspeed_10m,cloudcover,precipitation' AS variables,
       'Africa/Cairo' AS timezone
FROM l, (SELECT make_date(2026, i, 1) AS m FROM range(1, 13) t(i)) months
