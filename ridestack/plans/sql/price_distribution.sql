SELECT user_country,
       count(DISTINCT trip_id) AS total_trips,
       count(DISTINCT trip_id) FILTER (WHERE price IS NOT NULL) AS trips_with_price,
       count(DISTINCT trip_id) FILTER (WHERE price IS NOT NULL AND price_eur = 0) AS trips_with_price_zero,
       count(DISTINCT trip_id) FILTER (WHERE price IS NOT NULL AND price_eur > 0) AS trips_with_price_positive,
       CASE WHEN count(pos) > 0 THEN ((2 * sum(pos) + count(pos)) // (2 * count(pos))) / 100.0 END AS avg_price_eur,
       min(pos) / 100.0 AS min_price_eur,
       max(pos) / 100.0 AS max_price_eur,
       (CAST(2 * percentile_cont(0.5) WITHIN GROUP (ORDER BY pos) AS HUGEINT) + 1) // 2 / 100.0 AS median_price_eur,
       round(stddev_samp(pos) / 100.0, 2) AS stddev_price_eur
FROM (
    SELECT *, CASE WHEN price IS NOT NULL AND price_eur > 0 THEN eur_cents END AS pos
    FROM fact_measures WHERE reason IS NOT NULL
) t
GROUP BY user_country
ORDER BY total_trips DESC
