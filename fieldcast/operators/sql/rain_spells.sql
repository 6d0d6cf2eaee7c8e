-- Series of rainy hours at most three hours apart.
WITH hourly_weather AS (SELECT * FROM main.hourly_weather UNION ALL SELECT * FROM main.catchup_history),
rainy AS (
  SELECT *, lag(weather_time) OVER (PARTITION BY city, latitude, longitude ORDER BY weather_time) AS before
  FROM {stg_hourly_weather_one_per_hour} o WHERE precipitation > 0 AND NOT isnan(precipitation)
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR weather_time > before + INTERVAL 3 HOUR)
              OVER (PARTITION BY city, latitude, longitude ORDER BY weather_time) AS spell
  FROM rainy
)
SELECT city, latitude, longitude, min(weather_time) AS spell_start, max(weather_time) AS spell_end, count(*) AS rainy_hours,
       sum(precipitation) AS total_precipitation, max(precipitation) AS peak_precipitation
FROM numbered GROUP BY city, latitude, longitude, spell
