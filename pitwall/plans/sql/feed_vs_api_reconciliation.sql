-- Per driver, stop counts that differ between the live feed and the API, in races both sources cover.
WITH {stops},
feed_firsts AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM pit_events e
  ) WHERE rn = 1
),
feed AS (
  SELECT series, season, round, driver_id, count(*) AS n
  FROM feed_firsts WHERE driver_id IS NOT NULL GROUP BY ALL
),
api AS (
  SELECT series, season, round, driver_id, count(*) AS n
  FROM parsed WHERE driver_id IS NOT NULL GROUP BY ALL
),
both_races AS (
  SELECT DISTINCT series, season, round FROM parsed
  INTERSECT
  SELECT DISTINCT series, season, round FROM pit_events
),
keys AS (
  SELECT series, season, round, driver_id FROM feed
  UNION
  SELECT series, season, round, driver_id FROM api
)
SELECT k.series, k.season, k.round, k.driver_id,
       CAST(coalesce(f.n, 0) AS BIGINT) AS feed_stops, CAST(coalesce(a.n, 0) AS BIGINT) AS api_stops
FROM keys k
JOIN both_races b ON k.series = b.series AND k.season = b.season AND k.round = b.round
LEFT JOIN feed f ON k.series = f.series AND k.season = f.season AND k.round = f.round AND k.driver_id = f.driver_id
LEFT JOIN api a ON k.series = a.series AND k.season = a.season AND k.round = a.round AND k.driver_id = a.driver_id
WHERE coalesce(f.n, 0) <> coalesce(a.n, 0)
