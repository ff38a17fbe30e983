SELECT num_trips, count(*) AS n_trips FROM driver_performance GROUP BY num_trips ORDER BY num_trips
