SELECT 'trip_log' AS table_name, coalesce(sum(n - 1), 0) AS duplicate_rows
FROM (SELECT count(*) AS n FROM trip_log GROUP BY id, updated_at) t
UNION ALL SELECT 'riders', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM riders GROUP BY id, updated_at) t
UNION ALL SELECT 'drivers', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM drivers GROUP BY id, updated_at) t
UNION ALL SELECT 'cars', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM cars GROUP BY _id, updated_at) t
