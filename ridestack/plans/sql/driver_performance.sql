SELECT driver_id, driver_state,
       count(DISTINCT trip_id) AS num_trips,
       CAST(sum(price_eur) AS DOUBLE) AS total_revenue_eur,
       ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 AS avg_trip_price_eur,
       CASE WHEN count(eff_us) > 0 THEN ((200 * sum(eff_us) + count(eff_us) * 60000000) // (count(eff_us) * 120000000)) / 100.0 END
           AS avg_effective_trip_duration_min,
       CASE WHEN sum(eff_us) > 0 THEN ((2 * sum(eur_cents) * 60000000 + sum(eff_us)) // (2 * sum(eff_us))) / 100.0 END
           AS revenue_per_minute_eur
FROM fact_measures
WHERE is_priced
GROUP BY driver_id, driver_state
ORDER BY total_revenue_eur DESC
