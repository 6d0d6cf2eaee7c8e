-- Rows of the three staging and four warehouse tables.
WITH stg_h AS {stg_hourly_weather},
stg_f AS (
  SELECT DISTINCT city, latitude, longitude, weather_time FROM forecast_5days
  WHERE temperature IS NOT NULL AND weather_time >= TIMESTAMP '2026-12-20 00:00:00'
    AND weather_time < TIMESTAMP '2026-12-25 00:00:00'
),
places AS (SELECT city, latitude, longitude FROM stg_h UNION SELECT city, latitude, longitude FROM stg_f),
dates AS (SELECT CAST(weather_time AS DATE) FROM stg_h UNION SELECT CAST(weather_time AS DATE) FROM stg_f)
SELECT 'stg_hourly_weather' AS table_name, count(*) AS row_count FROM stg_h
UNION ALL SELECT 'stg_forecast', count(*) FROM stg_f
UNION ALL SELECT 'stg_locations', count(*) FROM places
UNION ALL SELECT 'dim_location' AS table_name, count(*) AS row_count FROM places
UNION ALL SELECT 'dim_date', count(*) FROM dates
UNION ALL SELECT 'fact_spray_recommendation', count(*) FROM stg_f
UNION ALL SELECT 'fact_chill_units', count(DISTINCT (city, latitude, longitude, CAST(weather_time AS DATE))) FROM stg_h
