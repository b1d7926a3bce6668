-- Driver dimension: driver id to permanent number, the last entry seen winning.
WITH {drivers}
SELECT driver_id, driver_number FROM dim
