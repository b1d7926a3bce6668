-- Per race and driver: stops, exact median duration and permanent number, seasons 2019-2023.
WITH {stops}, {drivers}, {summaries}
SELECT summary.*, dim.driver_number FROM summary LEFT JOIN dim USING (driver_id)
