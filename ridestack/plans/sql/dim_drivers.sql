SELECT driver_id, name, state, created_at, updated_at, valid_from, valid_to, is_valid FROM scd2_drivers
