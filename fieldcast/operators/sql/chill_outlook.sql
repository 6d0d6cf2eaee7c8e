-- Chill units of the season to 19 December and of the five forecast days after it.
WITH days AS (
  SELECT city, latitude, longitude, CAST(weather_time AS DATE) AS date, forecast,
         greatest(sum(CASE WHEN temperature <= 7.2 THEN 1.0 WHEN temperature <= 15.0 THEN 0.5 WHEN temperature <= 26.6 THEN 0.0
                         WHEN temperature <= 27.8 THEN -0.5 ELSE -1.0 END), 0.0) AS chill
  FROM (SELECT city, latitude, longitude, weather_time, temperature, false AS forecast
        FROM {stg_hourly_weather_one_per_hour}
        WHERE weather_time >= TIMESTAMP '2026-11-01' AND weather_time < TIMESTAMP '2026-12-20'
        UNION ALL SELECT city, latitude, longitude, weather_time, temperature, true FROM {stg_forecast})
  GROUP BY ALL
),
running AS (SELECT *, sum(chill) OVER (PARTITION BY city, latitude, longitude ORDER BY date) AS total FROM days)
SELECT city, latitude, longitude, count(*) FILTER (NOT forecast) AS observed_days,
       CAST(coalesce(sum(chill) FILTER (NOT forecast), 0) AS DOUBLE) AS observed_chill,
       CAST(sum(chill) FILTER (forecast) AS DOUBLE) AS forecast_chill, CAST(sum(chill) AS DOUBLE) AS projected_chill,
       min(date) FILTER (total >= 100) AS reached_on
FROM running GROUP BY ALL HAVING bool_or(forecast)
