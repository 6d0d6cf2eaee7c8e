-- Staged horizon hours, missing hours and first gap per forecast location.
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
grid AS (
  SELECT l.city, l.latitude, l.longitude, g.h
  FROM (SELECT DISTINCT city, latitude, longitude FROM forecast_5days) l,
       (SELECT TIMESTAMP '2026-12-20 00:00:00' + i * INTERVAL 1 HOUR AS h FROM range(120) t(i)) g
)
SELECT l.city, l.latitude, l.longitude,
       CAST((SELECT count(*) FROM stg_f s WHERE s.city = l.city AND s.latitude = l.latitude
                                            AND s.longitude = l.longitude) AS BIGINT) AS covered_hours,
       CAST(120 - (SELECT count(*) FROM stg_f s WHERE s.city = l.city AND s.latitude = l.latitude
                                                AND s.longitude = l.longitude) AS BIGINT) AS missing_hours,
       (SELECT min(g.h) FROM grid g WHERE g.city = l.city AND g.latitude = l.latitude AND g.longitude = l.longitude
          AND NOT EXISTS (SELECT 1 FROM stg_f s WHERE s.city = g.city AND s.latitude = g.latitude
                          AND s.longitude = g.longitude AND s.weather_time = g.h)) AS first_gap
FROM (SELECT DISTINCT city, latitude, longitude FROM forecast_5days) l
