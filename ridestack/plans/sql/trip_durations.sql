SELECT trip_id,
       total_us / 60000000.0 AS trip_duration_minutes,
       eff_us / 60000000.0 AS effective_trip_duration_minutes,
       CASE WHEN total_us IS NULL THEN 0 ELSE greatest(total_us - eff_us, 0) END / 60000000.0 AS waiting_time_minutes
FROM (
    SELECT trip_id,
           date_diff('microsecond', first_created_at, last_updated_at) AS total_us,
           CASE WHEN len(updated_list) >= 2
                THEN date_diff('microsecond', updated_list[len(updated_list) - 1], updated_list[len(updated_list)])
                ELSE date_diff('microsecond', first_created_at, last_updated_at) END AS eff_us
    FROM trip_timeline
) d
