SELECT duration_bucket,
       count(DISTINCT trip_id) AS num_trips,
       ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 AS avg_price_eur
FROM (
    SELECT *, CASE WHEN effective_trip_duration_minutes < 5 THEN '<5 min'
                   WHEN effective_trip_duration_minutes < 10 THEN '5-10 min'
                   WHEN effective_trip_duration_minutes < 20 THEN '10-20 min'
                   WHEN effective_trip_duration_minutes < 40 THEN '20-40 min'
                   ELSE '40+ min' END AS duration_bucket
    FROM fact_measures WHERE is_priced
) t
GROUP BY duration_bucket
ORDER BY num_trips DESC
