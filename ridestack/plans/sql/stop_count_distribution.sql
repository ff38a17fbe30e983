SELECT num_stops, count(*) AS trips_count FROM latest_trip_event GROUP BY num_stops ORDER BY num_stops NULLS LAST
