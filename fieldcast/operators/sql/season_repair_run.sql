-- Staged hours and chill of each location in the running season, before and after the repair of raw history.
WITH repaired AS {history_gap_repair},
before AS (
  WITH hourly_weather AS (SELECT * FROM main.hourly_weather UNION ALL SELECT * FROM main.catchup_history)
  SELECT * FROM {stg_hourly_weather_one_per_hour} b
),
after AS (
  WITH hourly_weather AS (
    SELECT * FROM main.hourly_weather UNION ALL SELECT * FROM main.catchup_history
    UNION ALL SELECT * EXCLUDE (call) FROM repaired)
  SELECT * FROM {stg_hourly_weather_one_per_hour} a
),
days AS (
  SELECT city, latitude, longitude, CAST(weather_time AS DATE) AS day, state, count(*) AS hours,
         CAST(greatest(sum(CASE WHEN temperature <= 7.2 THEN 1.0 WHEN temperature <= 15.0 THEN 0.5 WHEN temperature <= 26.6 THEN 0.0
                          WHEN temperature <= 27.8 THEN -0.5 ELSE -1.0 END), 0.0) AS DOUBLE) AS chill,
         count(DISTINCT CASE WHEN date_trunc('hour', weather_time) = weather_time THEN weather_time END) = 24 AS whole
  FROM (SELECT *, 'before' AS state FROM before UNION ALL SELECT *, 'after' FROM after) b
  WHERE weather_time >= TIMESTAMP '2026-11-01' AND weather_time < TIMESTAMP '2027-01-01'
  GROUP BY ALL
)
SELECT city, latitude, longitude, CAST(coalesce(sum(hours) FILTER (state = 'before'), 0) AS BIGINT) AS hours_before,
       CAST(sum(hours) FILTER (state = 'after') AS BIGINT) AS hours_after,
       coalesce(sum(chill) FILTER (state = 'before'), 0.0) AS chill_before, sum(chill) FILTER (state = 'after') AS chill_after,
       count(*) FILTER (state = 'after' AND whole) AS full_days
FROM days GROUP BY city, latitude, longitude
