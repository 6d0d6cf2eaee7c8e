-- Hourly spraying advice and reason for each staged forecast hour.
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
coded AS (
  SELECT l.location_id, dd.date_id, dd.date, f.weather_time, f.temperature, f.humidity, f.windspeed,
         f.precipitation, CASE
      WHEN f.windspeed IS NULL THEN 'unknown'
      WHEN f.windspeed > 15 THEN 'strictly_forbidden'
      WHEN f.windspeed > 10 THEN 'not_preferred'
      WHEN f.precipitation IS NULL THEN 'not_preferred'
      WHEN f.windspeed <= 6 AND f.precipitation = 0 THEN 'ideal'
      WHEN f.windspeed <= 6 AND f.precipitation <= 1 THEN 'caution'
      WHEN f.precipitation = 0 THEN 'caution'
      WHEN f.precipitation <= 1 THEN 'conditional'
      WHEN f.precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS cls, CASE
      WHEN f.windspeed <= 6 AND f.precipitation = 0 THEN 'best'
      WHEN f.windspeed > 15 THEN 'high_wind'
      WHEN f.precipitation > 5 THEN 'heavy_rain'
      ELSE 'assess' END AS rsn
  FROM stg_f f
  JOIN loc l ON f.city = l.location_name AND f.latitude = l.latitude AND f.longitude = l.longitude
  JOIN dd ON CAST(f.weather_time AS DATE) = dd.date
)
SELECT CAST(row_number() OVER (ORDER BY location_id, weather_time) AS BIGINT) AS spray_id,
       CAST(location_id AS BIGINT) AS location_id, CAST(date_id AS BIGINT) AS date_id, weather_time,
       temperature, humidity, windspeed, precipitation,
       CASE cls
      WHEN 'ideal' THEN '✅ رش مثالي'
      WHEN 'caution' THEN '⚠️ رش بحذر'
      WHEN 'conditional' THEN '⚠️ رش بشروط'
      WHEN 'unsuitable' THEN '❌ غير مناسب'
      WHEN 'not_preferred' THEN '❌ غير مفضل'
      WHEN 'forbidden' THEN '🚫 ممنوع'
      WHEN 'strictly_forbidden' THEN '🚫 ممنوع تمامًا'
      WHEN 'unknown' THEN 'غير معروف' END AS spray_application, CASE rsn
      WHEN 'best' THEN 'أفضل ظروف رش'
      WHEN 'high_wind' THEN 'رياح شديدة تسبب فقد كامل'
      WHEN 'heavy_rain' THEN 'أمطار غزيرة تغسل المبيد'
      WHEN 'assess' THEN 'ظروف تحتاج تقييم' END AS reason_spray_application
FROM coded
