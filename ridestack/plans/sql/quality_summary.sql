SELECT 'trip_log' AS table_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) + count(*) FILTER (WHERE "created_at" IS NULL) + count(*) FILTER (WHERE "updated_at" IS NULL) + count(*) FILTER (WHERE "user" IS NULL) + count(*) FILTER (WHERE "reason" IS NULL) + count(*) FILTER (WHERE "start_at" IS NULL) + count(*) FILTER (WHERE "driver" IS NULL) + count(*) FILTER (WHERE "car" IS NULL) + count(*) FILTER (WHERE "stops" IS NULL) + count(*) FILTER (WHERE ("price" IS NULL OR isnan("price"))) AS nulls_total, min(created_at) AS date_min, max(created_at) AS date_max FROM trip_log
UNION ALL
SELECT 'riders' AS table_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "mobile_num" IS NULL) + count(*) FILTER (WHERE "email" IS NULL) + count(*) FILTER (WHERE "created_at" IS NULL) + count(*) FILTER (WHERE "updated_at" IS NULL) + count(*) FILTER (WHERE "locale" IS NULL) AS nulls_total, min(created_at) AS date_min, max(created_at) AS date_max FROM riders
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "created_at" IS NULL) + count(*) FILTER (WHERE "updated_at" IS NULL) + count(*) FILTER (WHERE "state" IS NULL) AS nulls_total, min(created_at) AS date_min, max(created_at) AS date_max FROM drivers
UNION ALL
SELECT 'cars' AS table_name, count(*) AS rows, count(*) FILTER (WHERE "_id" IS NULL) + count(*) FILTER (WHERE "licensed" IS NULL) + count(*) FILTER (WHERE "disabled" IS NULL) + count(*) FILTER (WHERE "icon" IS NULL) + count(*) FILTER (WHERE "reg_plate" IS NULL) + count(*) FILTER (WHERE "created_at" IS NULL) + count(*) FILTER (WHERE "updated_at" IS NULL) + count(*) FILTER (WHERE "product_ids" IS NULL) AS nulls_total, min(created_at) AS date_min, max(created_at) AS date_max FROM cars
