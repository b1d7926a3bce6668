-- Expected payloads that are missing, failed, malformed or empty, one reason each (seasons 2019-2023).
WITH {stops},
usable_seasons AS (
  SELECT DISTINCT series, season FROM api_payloads
  WHERE endpoint = 'last_round' AND status = 200 AND json_valid(body)
),
seen AS (
  SELECT DISTINCT series, season FROM api_payloads WHERE season BETWEEN 2019 AND 2023
),
answers AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY series, season ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p WHERE endpoint = 'last_round' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1 AND season BETWEEN 2019 AND 2023
),
counted AS (
  SELECT series, season, trim(json_extract_string(body, '$.MRData.RaceTable.round')) AS n_text FROM answers
),
expected AS (
  SELECT series, season, CAST(r.round AS INTEGER) AS round
  FROM counted, range(1, coalesce(TRY_CAST(n_text AS BIGINT), 0) + 1) r(round)
  WHERE regexp_matches(n_text, '^[+-]?[0-9]+$') AND TRY_CAST(n_text AS BIGINT) >= 1
),
pit_rows AS (
  SELECT series, season, round,
         bool_or(status = 200 AND json_valid(body)) AS any_usable,
         bool_or(status <> 200) AS any_http_error,
         bool_or(status = 200 AND NOT json_valid(body)) AS any_malformed
  FROM api_payloads WHERE endpoint = 'pitstops'
  GROUP BY series, season, round
),
driver_pages AS (
  SELECT series, page_offset FROM api_payloads
  WHERE endpoint = 'drivers' AND status = 200
  GROUP BY series, page_offset
  HAVING count(*) FILTER (WHERE json_valid(body)) = 0
)
SELECT 'last_round' AS endpoint, s.series, s.season, CAST(NULL AS INTEGER) AS round,
       CAST(NULL AS INTEGER) AS page_offset, 'season_missing' AS reason
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM usable_seasons u WHERE u.series = s.series AND u.season = s.season)
UNION ALL
SELECT 'pitstops', e.series, e.season, e.round, CAST(NULL AS INTEGER),
       CASE WHEN p.any_http_error THEN 'http_error' WHEN p.any_malformed THEN 'malformed' ELSE 'missing' END
FROM expected e
LEFT JOIN pit_rows p ON e.series = p.series AND e.season = p.season AND e.round = p.round
WHERE NOT coalesce(p.any_usable, false)
UNION ALL
SELECT 'pitstops', pg.series, pg.season, pg.round, CAST(NULL AS INTEGER), 'empty'
FROM pages pg
WHERE pg.page_offset = 0
  AND NOT coalesce(json_array_length(pg.body, '$.MRData.RaceTable.Races') > 0, false)
  AND EXISTS (SELECT 1 FROM expected e WHERE e.series = pg.series AND e.season = pg.season AND e.round = pg.round)
UNION ALL
SELECT 'drivers', series, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), page_offset, 'malformed'
FROM driver_pages
