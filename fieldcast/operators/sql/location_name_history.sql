-- Which name each place carried when.
WITH loads AS (
  SELECT latitude, longitude, inserted_at, min(city) AS name
  FROM (SELECT * FROM hourly_weather UNION ALL SELECT * FROM catchup_history) a GROUP BY ALL
),
starts AS (
  SELECT *, lag(name) OVER w IS NOT DISTINCT FROM name AND row_number() OVER w > 1 AS same
  FROM loads WINDOW w AS (PARTITION BY latitude, longitude ORDER BY inserted_at)
)
SELECT latitude, longitude, name AS location_name, inserted_at AS valid_from,
       lead(inserted_at) OVER (PARTITION BY latitude, longitude ORDER BY inserted_at) AS valid_to,
       (SELECT count(*) FROM loads l WHERE l.latitude IS NOT DISTINCT FROM s.latitude AND l.longitude IS NOT DISTINCT FROM s.longitude
          AND l.inserted_at >= s.inserted_at
          AND NOT EXISTS (SELECT 1 FROM starts n WHERE NOT n.same AND n.latitude IS NOT DISTINCT FROM s.latitude
                            AND n.longitude IS NOT DISTINCT FROM s.longitude
                            AND n.inserted_at > s.inserted_at AND n.inserted_at <= l.inserted_at)) AS loads
FROM starts s WHERE NOT same
