SELECT f.*,
       coalesce(
           min(updated_at) FILTER (WHERE has_reason AND has_price) OVER (PARTITION BY id),
           min(updated_at) FILTER (WHERE has_reason) OVER (PARTITION BY id)
       ) AS final_event_time
FROM (
    SELECT r.*,
           lag(driver) OVER w IS NULL AS is_first_row,
           (driver IS DISTINCT FROM lag(driver) OVER w) OR (car IS DISTINCT FROM lag(car) OVER w) AS is_change_event,
           trim(coalesce(reason, ''), ' ') <> '' AS has_reason,
           price IS NOT NULL AS has_price
    FROM raw_trips r
    WINDOW w AS (PARTITION BY id ORDER BY updated_at)
) f
