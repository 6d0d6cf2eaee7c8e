-- Per location and horizon day: hours, ideal and good hours, first good hour, longest good run.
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
a AS (
  SELECT city, latitude, longitude, weather_time, CAST(weather_time AS DATE) AS date, CASE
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
), b AS (
  SELECT *, cls IN ('ideal', 'caution') AS good,
         lag(weather_time) OVER (PARTITION BY city, latitude, longitude, date ORDER BY weather_time) AS pt,
         lag(cls IN ('ideal', 'caution')) OVER (PARTITION BY city, latitude, longitude, date ORDER BY weather_time) AS pg
  FROM a
), c AS (
  SELECT *, sum(CASE WHEN good AND (pt IS NULL OR NOT pg OR pt <> weather_time - INTERVAL 1 HOUR) THEN 1 ELSE 0 END)
              OVER (PARTITION BY city, latitude, longitude, date ORDER BY weather_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM b
), d AS (
  SELECT *, sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (PARTITION BY city, latitude, longitude, date, run) AS len
  FROM c
)
SELECT city, latitude, longitude, date, CAST(count(*) AS BIGINT) AS hours,
       CAST(sum(CASE WHEN cls = 'ideal' THEN 1 ELSE 0 END) AS BIGINT) AS ideal_hours,
       CAST(sum(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS good_hours,
       min(CASE WHEN good THEN weather_time END) AS first_good_hour,
       CAST(coalesce(max(CASE WHEN good THEN len END), 0) AS BIGINT) AS longest_good_run
FROM d GROUP BY city, latitude, longitude, date
