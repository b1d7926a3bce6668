-- Per driver: the dimension's number as interval 0, then each effective rule, with the next start as end.
WITH {drivers},
rules AS (
  SELECT driver_id, from_season, driver_number FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, from_season
                                 ORDER BY recorded_at DESC, driver_number DESC) AS rn
    FROM number_rules WHERE driver_number IS NOT NULL
  ) WHERE rn = 1
),
ids AS (
  SELECT driver_id FROM dim UNION SELECT driver_id FROM rules
),
intervals AS (
  SELECT i.driver_id, 0 AS seq, CAST(NULL AS INTEGER) AS from_season, d.driver_number AS number
  FROM ids i LEFT JOIN dim d ON i.driver_id = d.driver_id
  UNION ALL
  SELECT driver_id, CAST(row_number() OVER (PARTITION BY driver_id ORDER BY from_season) AS INTEGER) AS seq,
         from_season, driver_number AS number
  FROM rules
)
SELECT driver_id, CAST(seq AS INTEGER) AS seq, from_season,
       lead(from_season) OVER (PARTITION BY driver_id ORDER BY seq) AS to_season, number
FROM intervals
