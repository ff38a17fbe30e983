SELECT reason, trips_count,
       ((2 * 10000 * trips_count + sum(trips_count) OVER ()) // (2 * sum(trips_count) OVER ())) / 100.0 AS pct
FROM (
    SELECT t.reason, count(DISTINCT t.id) AS trips_count
    FROM trip_log t JOIN trip_priced p ON t.id = p.id AND NOT p.priced
    WHERE length(t.reason) > 0
    GROUP BY t.reason
) g
ORDER BY trips_count DESC
