SELECT * FROM (
    SELECT 'scd2_users' AS table_name, user_id AS id, updated_at, count(*) AS n FROM scd2_users GROUP BY ALL
    UNION ALL SELECT 'scd2_drivers', driver_id, updated_at, count(*) FROM scd2_drivers GROUP BY ALL
    UNION ALL SELECT 'scd2_cars', car_id, updated_at, count(*) FROM scd2_cars GROUP BY ALL
    UNION ALL SELECT 'staging_trips', trip_id, updated_at, count(*) FROM staging_trips GROUP BY ALL
    UNION ALL SELECT 'dim_users', user_id, updated_at, count(*) FROM dim_users GROUP BY ALL
    UNION ALL SELECT 'dim_drivers', driver_id, updated_at, count(*) FROM dim_drivers GROUP BY ALL
    UNION ALL SELECT 'dim_cars', car_id, updated_at, count(*) FROM dim_cars GROUP BY ALL
    UNION ALL SELECT 'fact_trips', trip_id, updated_at, count(*) FROM fact_trips GROUP BY ALL
) k
WHERE n > 1 OR id IS NULL OR updated_at IS NULL
