-- Daily requests for each day missed since the last loaded day, up to 2027-01-04.
WITH l AS (
  SELECT DISTINCT city, latitude, longitude FROM weather_sites
  WHERE loader = 'daily' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
last AS (
  SELECT city, latitude, longitude, max(CAST(weather_time AS DATE)) AS d FROM hourly_weather GROUP BY 1, 2, 3
), days AS (
  SELECT l.city, l.latitude, l.longitude, coalesce(last.d + 1, DATE '2027-01-04') AS first_day
  FROM l LEFT JOIN last ON l.city = last.city AND l.latitude = last.latitude AND l.longitude = last.longitude
)
SELECT city, latitude, longitude, 'forecast' AS endpoint, CAST(g AS DATE) AS start_date, CAST(g AS DATE) AS end_date,
       CAST(NULL AS INTEGER) AS forecast_days, 'temperature_2m,relative_humidity_2m,pressure_msl,windspeed_10m,cloudcover,precipitation' AS variables, 'Africa/Cairo' AS timezone
FROM days, generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2027-01-04', INTERVAL 1 DAY) s(g)
WHERE first_day <= DATE '2027-01-04'
