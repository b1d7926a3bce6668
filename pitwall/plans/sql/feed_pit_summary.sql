-- Per race and driver from the live feed, each message counted once by its earliest delivery.
WITH firsts AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY event_id ORDER BY received_at, duration NULLS FIRST) AS rn
    FROM pit_events e
  ) WHERE rn = 1
),
parsed AS (
  SELECT *,
    CASE
      WHEN duration IS NULL THEN NULL
      WHEN regexp_matches(duration, '^([0-9]+:)?[0-9]{2}\.[0-9]{3}') THEN
        (coalesce(TRY_CAST(nullif(regexp_extract(duration, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 1), '') AS BIGINT), 0) * 60000
         + CAST(regexp_extract(duration, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 2) AS BIGINT) * 1000
         + CAST(regexp_extract(duration, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 3) AS BIGINT)) / 1000.0
      ELSE CAST(TRY_CAST(trim(duration) AS DECIMAL(38, 10)) AS DOUBLE)
    END AS duration_s
  FROM firsts
)
SELECT series, season, round, driver_id, count(*) AS n_pitstops, median(duration_s) AS median_pit_s,
       min(lap) AS first_lap, max(lap) AS last_lap
FROM parsed WHERE driver_id IS NOT NULL GROUP BY ALL
