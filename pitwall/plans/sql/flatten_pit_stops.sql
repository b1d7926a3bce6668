-- One row per stop of the latest usable fetch of every pit-stop page.
WITH {stops}
SELECT series, season, round, page_offset, pos, driver_id, lap, stop, time_of_day, duration_raw, duration_s
FROM parsed
