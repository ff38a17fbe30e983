SELECT id, name, created_at, updated_at, state
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY line_no) AS rn
    FROM drivers
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
) t
WHERE rn = 1
