SELECT id, updated_at, reason, driver, car, price, CAST(len(stops) AS INTEGER) AS num_stops
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_no DESC) AS rn
    FROM trip_log WHERE id IS NOT NULL
) t
WHERE rn = 1
