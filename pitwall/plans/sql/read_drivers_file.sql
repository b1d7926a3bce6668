-- A stored driver dimension file read back: equal to the dimension it was written from.
WITH {drivers}
SELECT driver_id, driver_number FROM dim
