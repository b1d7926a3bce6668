-- Shared steps: latest usable pit-stop page per key, and its stops with parsed durations.
pages AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY series, season, round, page_offset ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p
    WHERE endpoint = 'pitstops' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1
),
stops AS (
  SELECT series, season, round, page_offset, i::INTEGER AS pos,
         json_extract_string(body, '$.MRData.RaceTable.Races[0].PitStops[' || i || '].driverId') AS driver_id,
         TRY_CAST(json_extract_string(body, '$.MRData.RaceTable.Races[0].PitStops[' || i || '].lap') AS INTEGER) AS lap,
         TRY_CAST(json_extract_string(body, '$.MRData.RaceTable.Races[0].PitStops[' || i || '].stop') AS INTEGER) AS stop,
         json_extract_string(body, '$.MRData.RaceTable.Races[0].PitStops[' || i || '].time') AS time_of_day,
         json_extract_string(body, '$.MRData.RaceTable.Races[0].PitStops[' || i || '].duration') AS duration_raw
  FROM pages, range(CAST(coalesce(json_array_length(body, '$.MRData.RaceTable.Races[0].PitStops'), 0) AS BIGINT)) t(i)
),
parsed AS (
  SELECT *,
    CASE
      WHEN duration_raw IS NULL THEN NULL
      WHEN regexp_matches(duration_raw, '^([0-9]+:)?[0-9]{2}\.[0-9]{3}') THEN
        (coalesce(TRY_CAST(nullif(regexp_extract(duration_raw, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 1), '') AS BIGINT), 0) * 60000
         + CAST(regexp_extract(duration_raw, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 2) AS BIGINT) * 1000
         + CAST(regexp_extract(duration_raw, '^(?:([0-9]+):)?([0-9]{2})\.([0-9]{3})', 3) AS BIGINT)) / 1000.0
      ELSE CAST(TRY_CAST(trim(duration_raw) AS DECIMAL(38, 10)) AS DOUBLE)
    END AS duration_s
  FROM stops
)
