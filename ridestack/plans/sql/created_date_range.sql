SELECT 'trip_log' AS table_name, min(created_at) AS date_min, max(created_at) AS date_max FROM trip_log
UNION ALL SELECT 'riders', min(created_at), max(created_at) FROM riders
UNION ALL SELECT 'drivers', min(created_at), max(created_at) FROM drivers
UNION ALL SELECT 'cars', min(created_at), max(created_at) FROM cars
