-- Per race with a usable pit-stop page listing a race: announced total (first page) against stops collected.
WITH {stops},
usable AS (
  SELECT series, season, round, page_offset,
         json_array_length(body, '$.MRData.RaceTable.Races') > 0 AS has_races,
         trim(json_extract_string(body, '$.MRData.total')) AS total_text,
         coalesce(json_array_length(body, '$.MRData.RaceTable.Races[0].PitStops'), 0) AS n_stops
  FROM pages
),
per_race AS (
  SELECT series, season, round,
         count(*) AS n_pages,
         bool_or(coalesce(has_races, false)) AS any_races,
         arg_min(total_text, page_offset) AS total_text,
         sum(n_stops) AS collected
  FROM usable
  GROUP BY series, season, round
)
SELECT series, season, round,
       CASE WHEN regexp_matches(total_text, '^[+-]?[0-9]+$') THEN CAST(total_text AS BIGINT) END AS announced,
       CAST(collected AS BIGINT) AS collected,
       CAST(n_pages AS BIGINT) AS n_pages,
       coalesce(CASE WHEN regexp_matches(total_text, '^[+-]?[0-9]+$') THEN CAST(total_text AS BIGINT) END = collected, false)
         AS complete
FROM per_race
WHERE any_races
