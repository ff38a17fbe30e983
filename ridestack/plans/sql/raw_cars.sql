SELECT _id, licensed, disabled, icon, reg_plate, created_at, updated_at,
       coalesce(product_ids, CAST([] AS VARCHAR[])) AS product_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY _id, updated_at ORDER BY line_no) AS rn
    FROM cars
    WHERE _id IS NOT NULL AND updated_at IS NOT NULL
) t
WHERE rn = 1
