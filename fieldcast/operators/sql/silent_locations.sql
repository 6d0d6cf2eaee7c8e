-- Times at which a location's loads stayed away for more than 60 hours.
WITH reports AS (SELECT DISTINCT city, latitude, longitude, inserted_at FROM hourly_weather),
next AS (
  SELECT *, lead(inserted_at) OVER (PARTITION BY city, latitude, longitude ORDER BY inserted_at) AS next_report FROM reports
)
SELECT city, latitude, longitude, inserted_at AS last_report, inserted_at + INTERVAL 60 HOUR AS alert_at, next_report
FROM next WHERE coalesce(next_report, (SELECT max(inserted_at) FROM reports)) > inserted_at + INTERVAL 60 HOUR
