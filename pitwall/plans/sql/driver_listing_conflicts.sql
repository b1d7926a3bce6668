-- Drivers listed more than once with different permanent numbers, with the number the dimension keeps.
WITH {drivers},
listing AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY series, page_offset ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p
    WHERE endpoint = 'drivers' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1
),
listed AS (
  SELECT json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].driverId') AS driver_id,
         json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].permanentNumber') AS permanent_number
  FROM listing, range(CAST(coalesce(json_array_length(body, '$.MRData.DriverTable.Drivers'), 0) AS BIGINT)) t(i)
),
grouped AS (
  SELECT driver_id, count(*) AS n_entries,
         list_sort(list_distinct(list(permanent_number))) AS numbers,
         bool_or(permanent_number IS NULL) AS has_missing
  FROM listed
  WHERE driver_id IS NOT NULL
  GROUP BY driver_id
  HAVING count(*) >= 2 AND count(DISTINCT coalesce('v:' || permanent_number, 'absent')) >= 2
)
SELECT g.driver_id, g.n_entries, g.numbers, g.has_missing, dim.driver_number AS kept_number
FROM grouped g LEFT JOIN dim ON g.driver_id = dim.driver_id
