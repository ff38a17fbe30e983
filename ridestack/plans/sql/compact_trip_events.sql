SELECT id AS trip_id, user_id, reason, driver AS driver_id, car AS car_id, stops, price,
       created_at, updated_at, start_at
FROM flagged_trip_events
WHERE is_first_row OR is_change_event OR updated_at = final_event_time
