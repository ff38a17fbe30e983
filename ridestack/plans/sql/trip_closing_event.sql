SELECT id AS trip_id, min(final_event_time) AS final_event_time
FROM flagged_trip_events
WHERE final_event_time IS NOT NULL
GROUP BY id
