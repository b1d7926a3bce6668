-- Per driver and championship season: stops, races, exact median and busiest race.
WITH {stops},
per_race AS (
  SELECT series, season, round, driver_id, count(*) AS n FROM parsed
  WHERE driver_id IS NOT NULL GROUP BY ALL
)
SELECT p.series, p.season, p.driver_id, count(*) AS n_stops,
       (SELECT count(*) FROM per_race r WHERE r.series IS NOT DISTINCT FROM p.series AND r.season IS NOT DISTINCT FROM p.season AND r.driver_id = p.driver_id) AS n_races,
       median(duration_s) AS median_s,
       (SELECT max(n) FROM per_race r WHERE r.series IS NOT DISTINCT FROM p.series AND r.season IS NOT DISTINCT FROM p.season AND r.driver_id = p.driver_id) AS max_stops_in_race
FROM parsed p WHERE driver_id IS NOT NULL GROUP BY p.series, p.season, p.driver_id
