-- Spraying windows of the whole forecast log with the rain spells that spoiled hours of them.
WITH good AS (
  SELECT *, weather_time - row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY weather_time) * INTERVAL 1 HOUR AS run
  FROM {latest_forecast_all_hours} f
  WHERE windspeed <= 6 AND precipitation <= 1 OR windspeed <= 10 AND precipitation = 0
),
windows AS (
  SELECT city, latitude, longitude, run, min(weather_time) AS window_start, max(weather_time) AS window_end, count(*) AS window_hours
  FROM good GROUP BY city, latitude, longitude, run
),
spells AS {rain_spells},
lost AS (
  SELECT g.city, g.latitude, g.longitude, g.run, s.spell_start, s.spell_end, count(*) AS lost_hours
  FROM good g JOIN spells s ON s.city = g.city AND s.latitude = g.latitude AND s.longitude = g.longitude
    AND g.weather_time BETWEEN s.spell_start - INTERVAL 6 HOUR AND s.spell_end
  GROUP BY ALL
)
SELECT city, latitude, longitude, window_start, window_end, window_hours, spell_start, spell_end, lost_hours
FROM lost JOIN windows USING (city, latitude, longitude, run)
