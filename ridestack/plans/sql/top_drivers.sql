SELECT * FROM driver_performance
ORDER BY num_trips DESC, driver_id NULLS LAST, driver_state NULLS LAST
LIMIT 5
