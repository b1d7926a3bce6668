-- The driver dimension written as CSV and read back: equal to the dimension itself.
WITH {drivers}
SELECT driver_id, driver_number FROM dim
