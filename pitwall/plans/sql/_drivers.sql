-- Shared steps: the driver dimension, the entry seen last winning.
entries AS (
  SELECT payload_id, fetched_at, page_offset, i AS pos,
         json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].driverId') AS driver_id,
         json_extract_string(body, '$.MRData.DriverTable.Drivers[' || i || '].permanentNumber') AS permanent_number
  FROM api_payloads, range(CAST(coalesce(json_array_length(body, '$.MRData.DriverTable.Drivers'), 0) AS BIGINT)) t(i)
  WHERE endpoint = 'drivers' AND status = 200 AND json_valid(body)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id
      ORDER BY fetched_at DESC, page_offset DESC, pos DESC, payload_id DESC) AS rn
  FROM entries WHERE driver_id IS NOT NULL
),
dim AS (
  SELECT driver_id,
         CASE WHEN TRY_CAST(trim(permanent_number) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(permanent_number) AS DECIMAL(38, 10)))
              THEN TRY_CAST(TRY_CAST(trim(permanent_number) AS DECIMAL(38, 10)) AS INTEGER) END AS driver_number
  FROM ranked WHERE rn = 1
)
