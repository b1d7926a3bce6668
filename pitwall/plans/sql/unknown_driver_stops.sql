-- Driver ids with stops that the driver dimension does not list, with their stop and race counts.
WITH {stops}, {drivers}
SELECT series, driver_id, count(*) AS n_stops,
       count(DISTINCT CASE WHEN season IS NOT NULL AND round IS NOT NULL THEN (season, round) END) AS n_races
FROM parsed
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM dim)
GROUP BY series, driver_id
