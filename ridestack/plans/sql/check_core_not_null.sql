SELECT 'dim_users' AS table_name, 'user_id' AS id_column, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM dim_users
UNION ALL SELECT 'dim_drivers', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM dim_drivers
UNION ALL SELECT 'dim_cars', 'car_id', count(*) FILTER (WHERE car_id IS NULL) FROM dim_cars
UNION ALL SELECT 'fact_trips', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM fact_trips
