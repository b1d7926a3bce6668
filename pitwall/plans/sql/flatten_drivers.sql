-- One row per entry of the latest usable fetch of every driver listing page.
WITH listing AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY series, page_offset ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM api_payloads p
    WHERE endpoint = 'drivers' AND status = 200 AND json_valid(body)
  ) WHERE rn = 1
)
SELECT series, page_offset, CAST(i AS INTEGER) AS pos,
       json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].driverId') AS driver_id,
       json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].permanentNumber') AS permanent_number,
       json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].givenName') AS given_name,
       json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].familyName') AS family_name,
       fetched_at
FROM listing, range(CAST(coalesce(json_array_length(body, '$.MRData.DriverTable.Drivers'), 0) AS BIGINT)) t(i)
