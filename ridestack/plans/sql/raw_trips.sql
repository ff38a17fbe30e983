SELECT id, created_at, updated_at, "user" AS user_id, reason, start_at, driver, car,
       coalesce(stops, CAST([] AS STRUCT(loc DOUBLE[])[])) AS stops,
       CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DECIMAL(18, 4)) END AS price
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY line_no) AS rn
    FROM trip_log
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
) t
WHERE rn = 1
