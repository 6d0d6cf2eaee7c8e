-- Observed hours more than 1.95 degrees from the last forecast issued before them.
WITH hourly_weather AS (SELECT * FROM main.hourly_weather UNION ALL SELECT * FROM main.catchup_history),
issued AS (
  SELECT * FROM forecast_5days WHERE temperature IS NOT NULL AND inserted_at <= weather_time
  QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude, weather_time ORDER BY inserted_at DESC, temperature) = 1
)
SELECT o.city, o.latitude, o.longitude, o.weather_time, f.inserted_at AS issued_at, f.temperature AS forecast_temperature,
       o.temperature AS observed_temperature, f.temperature - o.temperature AS error
FROM {stg_hourly_weather_one_per_hour} o JOIN issued f USING (city, latitude, longitude, weather_time)
WHERE NOT isnan(f.temperature - o.temperature) AND abs(f.temperature - o.temperature) > 1.95
