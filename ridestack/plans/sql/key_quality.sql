SELECT table_name, id_column, total_rows, distinct_ids, null_ids, total_rows - distinct_ids - null_ids AS duplicated_ids
FROM (
    SELECT 'trip_log' AS table_name, 'id' AS id_column, count(*) AS total_rows, count(DISTINCT id) AS distinct_ids,
           count(*) FILTER (WHERE id IS NULL) AS null_ids FROM trip_log
    UNION ALL SELECT 'riders', 'id', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM riders
    UNION ALL SELECT 'drivers', 'id', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM drivers
    UNION ALL SELECT 'cars', '_id', count(*), count(DISTINCT _id), count(*) FILTER (WHERE _id IS NULL) FROM cars
) t
