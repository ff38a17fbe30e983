SELECT 'trip_log' AS table_name, 'line_no' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("line_no" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("id" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'created_at' AS column_name, 3 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("created_at" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'updated_at' AS column_name, 4 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("updated_at" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'user' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("user" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'reason' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("reason" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'start_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("start_at" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'driver' AS column_name, 8 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("driver" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'car' AS column_name, 9 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("car" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'stops' AS column_name, 10 AS ordinal, 'array<struct<loc:array<double>>>' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT ("stops" IS NULL)) AS non_null FROM trip_log
UNION ALL
SELECT 'trip_log' AS table_name, 'price' AS column_name, 11 AS ordinal, 'double' AS data_type, count(*) AS num_rows, 11 AS num_columns, count(*) FILTER (WHERE NOT (("price" IS NULL OR isnan("price")))) AS non_null FROM trip_log
UNION ALL
SELECT 'riders' AS table_name, 'line_no' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("line_no" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("id" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("name" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'mobile_num' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("mobile_num" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'email' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("email" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'created_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("created_at" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'updated_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("updated_at" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'riders' AS table_name, 'locale' AS column_name, 8 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 8 AS num_columns, count(*) FILTER (WHERE NOT ("locale" IS NULL)) AS non_null FROM riders
UNION ALL
SELECT 'drivers' AS table_name, 'line_no' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("line_no" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("id" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("name" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'created_at' AS column_name, 4 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("created_at" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'updated_at' AS column_name, 5 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("updated_at" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'state' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 6 AS num_columns, count(*) FILTER (WHERE NOT ("state" IS NULL)) AS non_null FROM drivers
UNION ALL
SELECT 'cars' AS table_name, 'line_no' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("line_no" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, '_id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("_id" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'licensed' AS column_name, 3 AS ordinal, 'boolean' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("licensed" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'disabled' AS column_name, 4 AS ordinal, 'boolean' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("disabled" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'icon' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("icon" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'reg_plate' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("reg_plate" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'created_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("created_at" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'updated_at' AS column_name, 8 AS ordinal, 'timestamp_ntz' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("updated_at" IS NULL)) AS non_null FROM cars
UNION ALL
SELECT 'cars' AS table_name, 'product_ids' AS column_name, 9 AS ordinal, 'array<string>' AS data_type, count(*) AS num_rows, 9 AS num_columns, count(*) FILTER (WHERE NOT ("product_ids" IS NULL)) AS non_null FROM cars
