-- Running chill of each location-day beside the same day of the season before.
WITH c AS {cumulative_chill_season}
SELECT c.location_id, c.date, c.season_start, c.cumulative, CAST(c.date - INTERVAL 1 YEAR AS DATE) AS previous_date,
       sum(p.total_chill_units) AS previous_cumulative, c.cumulative - sum(p.total_chill_units) AS difference
FROM c LEFT JOIN c p ON p.location_id = c.location_id AND p.date <= CAST(c.date - INTERVAL 1 YEAR AS DATE)
  AND p.date >= CAST(c.season_start - INTERVAL 1 YEAR AS DATE)
GROUP BY c.location_id, c.date, c.season_start, c.cumulative
