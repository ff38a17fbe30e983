SELECT 'trip_log' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'user' AS column_name, count(*) FILTER (WHERE "user" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'reason' AS column_name, count(*) FILTER (WHERE "reason" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'start_at' AS column_name, count(*) FILTER (WHERE "start_at" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'driver' AS column_name, count(*) FILTER (WHERE "driver" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'car' AS column_name, count(*) FILTER (WHERE "car" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'stops' AS column_name, count(*) FILTER (WHERE "stops" IS NULL) AS nulls FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE ("price" IS NULL OR isnan("price"))) AS nulls FROM trip_log
UNION ALL
SELECT 'riders' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'mobile_num' AS column_name, count(*) FILTER (WHERE "mobile_num" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE "email" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'locale' AS column_name, count(*) FILTER (WHERE "locale" IS NULL) AS nulls FROM riders
UNION ALL
SELECT 'drivers' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS nulls FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS nulls FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS nulls FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS nulls FROM drivers
UNION ALL
SELECT 'cars' AS table_name, '_id' AS column_name, count(*) FILTER (WHERE "_id" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'licensed' AS column_name, count(*) FILTER (WHERE "licensed" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'disabled' AS column_name, count(*) FILTER (WHERE "disabled" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'icon' AS column_name, count(*) FILTER (WHERE "icon" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'reg_plate' AS column_name, count(*) FILTER (WHERE "reg_plate" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS nulls FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'product_ids' AS column_name, count(*) FILTER (WHERE "product_ids" IS NULL) AS nulls FROM cars
