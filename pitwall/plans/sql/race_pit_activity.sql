-- Per race: stops, drivers stopping, median, fastest and slowest stop, unparsed durations.
WITH {stops}
SELECT series, season, round, count(*) AS n_stops, count(DISTINCT driver_id) AS n_drivers,
       median(duration_s) AS median_s, min(duration_s) AS fastest_s, max(duration_s) AS slowest_s,
       count(*) FILTER (WHERE duration_s IS NULL) AS n_unparsed
FROM parsed GROUP BY series, season, round
