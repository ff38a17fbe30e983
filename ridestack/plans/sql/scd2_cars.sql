SELECT _id AS car_id, licensed, disabled, icon, reg_plate, product_ids, created_at, updated_at,
       CASE WHEN row_number() OVER w = 1 THEN created_at ELSE lag(updated_at) OVER w END AS valid_from,
       CASE WHEN lead(updated_at) OVER w IS NULL THEN NULL ELSE updated_at END AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_valid
FROM raw_cars
WINDOW w AS (PARTITION BY _id ORDER BY updated_at)
