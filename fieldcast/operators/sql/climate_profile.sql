-- Temperature and rain of each location by hour of day, month, season and overall.
WITH obs AS {stg_hourly_weather_one_per_hour},
levels AS (
  SELECT *, 'hour' AS level, CAST(hour(weather_time) AS INT) AS period FROM obs
  UNION ALL SELECT *, 'month', CAST(month(weather_time) AS INT) FROM obs
  UNION ALL SELECT *, 'season', CAST(year(weather_time) - CASE WHEN month(weather_time) < 11 THEN 1 ELSE 0 END AS INT) FROM obs
  UNION ALL SELECT *, 'all', NULL FROM obs
)
SELECT city, latitude, longitude, level, period, count(*) AS hours, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, sum(precipitation) AS total_precipitation
FROM levels GROUP BY city, latitude, longitude, level, period
