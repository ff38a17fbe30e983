SELECT entity_type,
       CAST(date_sub('year', created_at, TIMESTAMP '2024-01-01 00:00:00') AS INTEGER) AS years_registered,
       count(*) AS num_entities
FROM (
    SELECT 'user' AS entity_type, created_at FROM dim_users
    UNION ALL SELECT 'driver', created_at FROM dim_drivers
    UNION ALL SELECT 'car', created_at FROM dim_cars
) v
GROUP BY ALL
ORDER BY entity_type, years_registered NULLS LAST
