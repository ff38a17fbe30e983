SELECT entity, distinct_in_trips, with_dim,
       CASE WHEN distinct_in_trips > 0 THEN ((2 * 10000 * with_dim + distinct_in_trips) // (2 * distinct_in_trips)) / 100.0 END
           AS pct_with_dim
FROM (
    SELECT 'driver' AS entity, count(*) AS distinct_in_trips,
           count(*) FILTER (WHERE v IN (SELECT id FROM drivers WHERE id IS NOT NULL)) AS with_dim
    FROM (SELECT DISTINCT driver AS v FROM trip_log WHERE driver IS NOT NULL) t
    UNION ALL
    SELECT 'car', count(*), count(*) FILTER (WHERE v IN (SELECT _id FROM cars WHERE _id IS NOT NULL))
    FROM (SELECT DISTINCT car AS v FROM trip_log WHERE car IS NOT NULL) t
    UNION ALL
    SELECT 'user', count(*), count(*) FILTER (WHERE v IN (SELECT id FROM riders WHERE id IS NOT NULL))
    FROM (SELECT DISTINCT "user" AS v FROM trip_log WHERE "user" IS NOT NULL) t
) c
