-- Pit-summary rows with the car number in force for their season (as-of join on the rules).
WITH {stops}, {drivers}, {summaries},
pit AS (
  SELECT summary.series, summary.season, summary.round, summary.driver_id, dim.driver_number
  FROM summary LEFT JOIN dim USING (driver_id)
),
rules AS (
  SELECT driver_id, from_season, driver_number FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, from_season
                                 ORDER BY recorded_at DESC, driver_number DESC) AS rn
    FROM number_rules WHERE driver_number IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.series, p.season, p.round, p.driver_id, p.driver_number AS api_number,
       r.from_season AS rule_from_season,
       coalesce(r.driver_number, p.driver_number) AS effective_number
FROM pit p ASOF LEFT JOIN rules r ON p.driver_id = r.driver_id AND p.season >= r.from_season
