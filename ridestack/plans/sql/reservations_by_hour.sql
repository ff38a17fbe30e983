SELECT start_hour, count(*) AS n_reservations
FROM fact_trips
WHERE reason IS NOT NULL AND waiting_time_minutes > 60
GROUP BY start_hour
ORDER BY start_hour NULLS LAST
