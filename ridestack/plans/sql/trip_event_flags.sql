SELECT id AS trip_id, updated_at, is_first_row, is_change_event, has_reason, has_price
FROM flagged_trip_events
