-- Per API page key: distinct fetches, failed ones, and the newest parsable status-200 payload.
WITH once AS (
  SELECT DISTINCT endpoint, series, season, round, page_offset, payload_id, fetched_at,
         coalesce(status = 200 AND json_valid(body), false) AS ok
  FROM api_payloads
),
counts AS (
  SELECT endpoint, series, season, round, page_offset,
         count(DISTINCT payload_id) AS n_fetches,
         count(DISTINCT CASE WHEN NOT ok THEN payload_id END) AS n_failed
  FROM once
  GROUP BY endpoint, series, season, round, page_offset
),
pick AS (
  SELECT * FROM (
    SELECT endpoint, series, season, round, page_offset, payload_id, fetched_at,
           row_number() OVER (PARTITION BY endpoint, series, season, round, page_offset
                              ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM once WHERE ok
  ) WHERE rn = 1
)
SELECT c.endpoint, c.series, c.season, c.round, c.page_offset, c.n_fetches, c.n_failed,
       p.payload_id AS use_payload_id, p.fetched_at AS use_fetched_at
FROM counts c
LEFT JOIN pick p
  ON c.endpoint IS NOT DISTINCT FROM p.endpoint AND c.series IS NOT DISTINCT FROM p.series
 AND c.season IS NOT DISTINCT FROM p.season AND c.round IS NOT DISTINCT FROM p.round
 AND c.page_offset IS NOT DISTINCT FROM p.page_offset
