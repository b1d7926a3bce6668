-- Shared steps: rounds of the listed seasons, and per race and driver the stop count and median.
last_round AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY series, season ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p WHERE endpoint = 'last_round' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1 AND season BETWEEN 2019 AND 2023
),
rounds AS (
  SELECT series, season, r.round
  FROM last_round, range(1, coalesce(TRY_CAST(trim(json_extract_string(body, '$.MRData.RaceTable.round')) AS INTEGER), 0) + 1) r(round)
),
summary AS (
  SELECT s.series, s.season, s.round, s.driver_id, count(*) AS n_pitstops, median(s.duration_s) AS median_pit_s
  FROM parsed s JOIN rounds r ON s.series = r.series AND s.season = r.season AND s.round = r.round
  WHERE s.driver_id IS NOT NULL GROUP BY ALL
)
