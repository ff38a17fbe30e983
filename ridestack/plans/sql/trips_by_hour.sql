SELECT start_hour,
       count(DISTINCT trip_id) AS num_trips,
       ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 AS avg_price_eur,
       CASE WHEN count(eff_us) > 0 THEN ((200 * sum(eff_us) + count(eff_us) * 60000000) // (count(eff_us) * 120000000)) / 100.0 END
           AS avg_effective_trip_duration_min,
       CASE WHEN count(wait_us) > 0 THEN ((200 * sum(wait_us) + count(wait_us) * 60000000) // (count(wait_us) * 120000000)) / 100.0 END
           AS avg_waiting_time_min
FROM fact_measures
WHERE is_priced
GROUP BY start_hour
ORDER BY start_hour NULLS LAST
