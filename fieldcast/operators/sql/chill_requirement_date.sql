-- First date each location-season reaches 200 chill units.
WITH stg_h AS (
  SELECT DISTINCT city, latitude, longitude, weather_time, temperature, windspeed, humidity, pressure, cloudcover, precipitation, inserted_at
  FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
),
stg_f AS (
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
loc AS (
  SELECT row_number() OVER (ORDER BY city ASC NULLS LAST, latitude ASC NULLS LAST,
                            longitude ASC NULLS LAST) AS location_id,
         city AS location_name, latitude, longitude
  FROM (SELECT city, latitude, longitude FROM stg_h UNION SELECT city, latitude, longitude FROM stg_f) u
),
dd AS (
  SELECT row_number() OVER (ORDER BY date) AS date_id, date
  FROM (SELECT CAST(weather_time AS DATE) AS date FROM stg_h
        UNION SELECT CAST(weather_time AS DATE) FROM stg_f) d
),
fact AS (
  SELECT l.location_id, dd.date_id, dd.date, greatest(sum(CASE WHEN h.temperature <= 7.2 THEN 1.0 WHEN h.temperature <= 15.0 THEN 0.5
                   WHEN h.temperature <= 26.6 THEN 0.0 WHEN h.temperature <= 27.8 THEN -0.5 ELSE -1.0 END), 0.0) AS total_chill_units
  FROM stg_h h
  JOIN loc l ON h.city = l.location_name AND h.latitude = l.latitude AND h.longitude = l.longitude
  JOIN dd ON CAST(h.weather_time AS DATE) = dd.date
  GROUP BY l.location_id, dd.date_id, dd.date
),
cum AS (
  SELECT location_id, date,
         CASE WHEN month(date) >= 11 THEN make_date(year(date), 11, 1)
              ELSE make_date(year(date) - 1, 11, 1) END AS season_start,
         total_chill_units
  FROM fact
), cum2 AS (
  SELECT *, sum(total_chill_units) OVER (PARTITION BY location_id, season_start ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
  FROM cum
)
SELECT CAST(location_id AS BIGINT) AS location_id, season_start, min(date) AS reached_on,
       CAST(date_diff('day', season_start, min(date)) AS INTEGER) AS days_to_reach
FROM cum2 WHERE cumulative >= 200
GROUP BY location_id, season_start
