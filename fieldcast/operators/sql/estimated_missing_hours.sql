-- Hours missing from each location's history, estimated from locations within 100 km.
WITH obs AS {stg_hourly_weather_one_per_hour},
places AS (SELECT city, latitude, longitude, min(weather_time) AS a, max(weather_time) AS b FROM obs GROUP BY ALL),
missing AS (
  SELECT city, latitude, longitude, h AS weather_time
  FROM places, range(date_trunc('hour', a), b + INTERVAL 1 SECOND, INTERVAL 1 HOUR) r(h)
  WHERE h >= a AND (city, latitude, longitude, h) NOT IN (SELECT (city, latitude, longitude, weather_time) FROM obs)
),
near AS (
  SELECT p.city, p.latitude, p.longitude, q.city AS c, q.latitude AS lat, q.longitude AS lon,
         2 * 6371 * asin(sqrt(pow(sin(radians(p.latitude - q.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(q.latitude))
                              * pow(sin(radians(p.longitude - q.longitude) / 2), 2))) AS km
  FROM places p, places q
  WHERE (p.city, p.latitude, p.longitude) <> (q.city, q.latitude, q.longitude)
)
SELECT m.city, m.latitude, m.longitude, m.weather_time, count(o.city) AS neighbours,
       sum(o.temperature / (1 + km)) / sum(CASE WHEN o.city IS NOT NULL THEN 1 / (1 + km) END) AS temperature,
       sum(o.humidity / (1 + km)) / sum(CASE WHEN o.city IS NOT NULL THEN 1 / (1 + km) END) AS humidity,
       sum(o.windspeed / (1 + km)) / sum(CASE WHEN o.city IS NOT NULL THEN 1 / (1 + km) END) AS windspeed
FROM missing m
LEFT JOIN near n ON n.km <= 100 AND n.city = m.city AND n.latitude = m.latitude AND n.longitude = m.longitude
LEFT JOIN obs o ON o.city = n.c AND o.latitude = n.lat AND o.longitude = n.lon AND o.weather_time = m.weather_time
GROUP BY ALL
