-- Forecast advice against observed advice by lead day, after fourteen nights of loads.
WITH added AS MATERIALIZED {nightly_ingest},
hourly_weather AS (
  SELECT * FROM main.hourly_weather UNION ALL SELECT * EXCLUDE target FROM added WHERE target = 'history'
),
forecast_5days AS (
  SELECT * FROM main.forecast_5days UNION ALL SELECT * EXCLUDE target FROM added WHERE target = 'forecast'
),
seen AS {stg_hourly_weather_one_per_hour},
said AS (
  SELECT *, date_diff('day', CAST(inserted_at AS DATE), CAST(weather_time AS DATE)) AS lead_day
  FROM forecast_5days
  WHERE temperature IS NOT NULL AND weather_time IS NOT NULL AND inserted_at IS NOT NULL AND lead_day >= 0
  QUALIFY row_number() OVER (
      PARTITION BY city, latitude, longitude, weather_time, lead_day
      ORDER BY inserted_at DESC, temperature ASC NULLS LAST, windspeed ASC NULLS LAST, humidity ASC NULLS LAST,
               pressure ASC NULLS LAST, cloudcover ASC NULLS LAST, precipitation ASC NULLS LAST) = 1
),
pairs AS (
  SELECT f.lead_day, f.cls AS forecast_class, o.cls AS observed_class
  FROM (SELECT *, CASE
      WHEN windspeed IS NULL THEN 'unknown'
      WHEN windspeed > 15 THEN 'strictly_forbidden'
      WHEN windspeed > 10 OR precipitation IS NULL THEN 'not_preferred'
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'ideal'
      WHEN windspeed <= 6 AND precipitation <= 1 OR precipitation = 0 THEN 'caution'
      WHEN precipitation <= 1 THEN 'conditional'
      WHEN precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS cls FROM said) f
  JOIN (SELECT *, CASE
      WHEN windspeed IS NULL THEN 'unknown'
      WHEN windspeed > 15 THEN 'strictly_forbidden'
      WHEN windspeed > 10 OR precipitation IS NULL THEN 'not_preferred'
      WHEN windspeed <= 6 AND precipitation = 0 THEN 'ideal'
      WHEN windspeed <= 6 AND precipitation <= 1 OR precipitation = 0 THEN 'caution'
      WHEN precipitation <= 1 THEN 'conditional'
      WHEN precipitation <= 5 THEN 'unsuitable'
      ELSE 'forbidden' END AS cls FROM seen) o USING (city, latitude, longitude, weather_time)
)
SELECT CAST(lead_day AS INTEGER) AS lead_day, forecast_class, observed_class, count(*) AS hours
FROM pairs GROUP BY ALL
