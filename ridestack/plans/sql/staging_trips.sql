SELECT * FROM compact_trip_events WHERE len(stops) = 2
