-- Dates of staged history and staged forecast, numbered ascending, with calendar parts.
WITH d AS (
  SELECT CAST(weather_time AS DATE) AS date FROM hourly_weather
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND weather_time IS NOT NULL
  UNION
  SELECT CAST(weather_time AS DATE) FROM forecast_5days
  WHERE temperature IS NOT NULL
    AND weather_time >= TIMESTAMP '2026-12-20 00:00:00'
    AND weather_time < TIMESTAMP '2026-12-25 00:00:00'
)
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_id, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year, rpad(dayname(date), 9, ' ') AS day_name
FROM d
