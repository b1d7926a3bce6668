-- The three fastest stops of every race, ranked 1..3 (ties broken by driver, lap, page, position).
WITH {stops}
SELECT series, season, round, CAST(rnk AS INTEGER) AS rank, driver_id, lap, duration_s
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY series, season, round
      ORDER BY duration_s, driver_id, lap NULLS FIRST, page_offset NULLS FIRST, pos NULLS FIRST) AS rnk
  FROM parsed
  WHERE duration_s IS NOT NULL AND driver_id IS NOT NULL
)
WHERE rnk <= 3
