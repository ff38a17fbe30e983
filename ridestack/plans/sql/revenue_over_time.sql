SELECT trip_year, trip_month, trip_date, num_trips, total_revenue_eur, avg_trip_price_eur,
       CASE WHEN trip_date IS NOT NULL THEN 'daily' WHEN trip_month IS NOT NULL THEN 'monthly'
            WHEN trip_year IS NOT NULL THEN 'yearly' ELSE 'total' END AS aggregation_level
FROM (
    SELECT trip_year, trip_month, trip_date,
           count(DISTINCT trip_id) AS num_trips,
           CAST(sum(price_eur) AS DOUBLE) AS total_revenue_eur,
           CASE WHEN count(eur_cents) > 0 THEN ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 END
               AS avg_trip_price_eur
    FROM (
        SELECT CAST(date_trunc('year', start_day) AS DATE) AS trip_year,
               CAST(date_trunc('month', start_day) AS DATE) AS trip_month,
               start_day AS trip_date, trip_id, price_eur, eur_cents
        FROM fact_measures WHERE is_priced
    ) p
    GROUP BY GROUPING SETS ((trip_year, trip_month, trip_date), (trip_year, trip_month), (trip_year), ())
) g
ORDER BY trip_year NULLS LAST, trip_month NULLS LAST, trip_date NULLS LAST
