-- Maximal runs of consecutive ideal or caution forecast hours per location.
WITH stg_f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude, weather_time
                                 ORDER BY inserted_at DESC NULLS FIRST, temperature ASC NULLS LAST, windspeed ASC NULLS LAST,
               humidity ASC NULLS LAST, pressure ASC NULLS LAST, cloudcover ASC NULLS LAST,
               precipitation ASC NULLS LAST) AS rn
    FROM forecast_5days
    WHERE temperature IS NOT NULL
      AND weather_time >= TIMESTAMP '2026-12-20 00:00:00'
      AND weather_time < TIMESTAMP '2026-12-25 00:00:00') r
  WHERE rn = 1
),
good AS (
  SELECT city, latitude, longitude, weather_time, CASE
      WHEN windspeed IS NULL THEN 'unknown'
      WHEN windspeed > 15 THEN 'strictly_forbidden'
      WHEN windspeed > 10 THEN 'not_preferred'
      WHEN precipitation IS NULL THEN 'not_preferred'
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'ideal'
      WHEN windspeed <= 6 AND precipitation <= 1 THEN 'caution'
      WHEN precipitation = 0 THEN 'caution'
      WHEN precipitation <= 1 THEN 'conditional'
      WHEN precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS cls FROM stg_f
), g2 AS (
  SELECT * FROM good WHERE cls IN ('ideal', 'caution')
), g3 AS (
  SELECT *, CASE WHEN lag(weather_time) OVER (PARTITION BY city, latitude, longitude ORDER BY weather_time)
                      = weather_time - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS s
  FROM g2
), g4 AS (
  SELECT *, sum(s) OVER (PARTITION BY city, latitude, longitude ORDER BY weather_time
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g3
)
SELECT city, latitude, longitude, min(weather_time) AS window_start, max(weather_time) AS window_end,
       CAST(count(*) AS BIGINT) AS hours, CAST(sum(CASE WHEN cls = 'ideal' THEN 1 ELSE 0 END) AS BIGINT) AS ideal_hours
FROM g4 GROUP BY city, latitude, longitude, run
