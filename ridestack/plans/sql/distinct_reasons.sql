SELECT DISTINCT reason FROM trip_log
