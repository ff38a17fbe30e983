SELECT reason, num_trips,
       avg_price_eur,
       ((2 * 10000 * rows_n + sum(rows_n) OVER ()) // (2 * sum(rows_n) OVER ())) / 100.0 AS pct_total
FROM (
    SELECT reason,
           count(DISTINCT trip_id) AS num_trips,
           CASE WHEN count(*) FILTER (WHERE price_eur IS NULL) = 0 THEN
                ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 END AS avg_price_eur,
           count(*) AS rows_n
    FROM fact_measures
    WHERE reason IS NOT NULL
    GROUP BY reason
) g
ORDER BY num_trips DESC
