-- Coordinates listed under two or more differing names across the location lists.
SELECT latitude, longitude, list_sort(list(DISTINCT city)) AS names, list_sort(list(DISTINCT loader)) AS loaders
FROM weather_sites
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
HAVING count(DISTINCT city) >= 2
