-- Rounds 1..n of each listed season (2019-2023), n read as a whole number from the latest usable answer.
WITH answers AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY series, season ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p WHERE endpoint = 'last_round' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1 AND season BETWEEN 2019 AND 2023
),
counted AS (
  SELECT series, season, trim(json_extract_string(body, '$.MRData.RaceTable.round')) AS n_text FROM answers
)
SELECT series, season, CAST(r.round AS INTEGER) AS round
FROM counted, range(1, coalesce(TRY_CAST(n_text AS BIGINT), 0) + 1) r(round)
WHERE regexp_matches(n_text, '^[+-]?[0-9]+$') AND TRY_CAST(n_text AS BIGINT) >= 1
