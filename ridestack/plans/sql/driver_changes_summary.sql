SELECT CASE WHEN count(n) > 0 THEN ((200 * sum(n) + count(n)) // (2 * count(n))) / 100.0 END AS avg_driver_changes,
       min(n) AS min_driver_changes,
       max(n) AS max_driver_changes
FROM (SELECT trip_id, count(DISTINCT driver_id) AS n FROM fact_trips GROUP BY trip_id) t
