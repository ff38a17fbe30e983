SELECT car_id, licensed, disabled, icon, reg_plate, product_ids, CAST(len(product_ids) AS INTEGER) AS num_products,
       created_at, updated_at, valid_from, valid_to, is_valid
FROM scd2_cars
