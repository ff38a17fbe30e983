SELECT count(DISTINCT trip_id) AS total_trips,
       count(DISTINCT trip_id) FILTER (WHERE price IS NOT NULL) AS valid_trips,
       CAST(sum(price_eur) FILTER (WHERE price IS NOT NULL) AS DOUBLE) AS total_revenue_eur,
       CASE WHEN count(eur_cents) FILTER (WHERE price IS NOT NULL) > 0 THEN
           ((2 * sum(eur_cents) FILTER (WHERE price IS NOT NULL) + count(eur_cents) FILTER (WHERE price IS NOT NULL))
            // (2 * count(eur_cents) FILTER (WHERE price IS NOT NULL))) / 100.0 END AS avg_trip_price_eur,
       CASE WHEN count(eff_us) > 0 THEN ((200 * sum(eff_us) + count(eff_us) * 60000000) // (count(eff_us) * 120000000)) / 100.0 END
           AS avg_effective_trip_duration_min,
       CASE WHEN count(wait_us) > 0 THEN ((200 * sum(wait_us) + count(wait_us) * 60000000) // (count(wait_us) * 120000000)) / 100.0 END
           AS avg_waiting_time_min,
       CASE WHEN sum(eff_us) > 0 THEN
           ((2 * sum(eur_cents) FILTER (WHERE price IS NOT NULL) * 60000000 + sum(eff_us)) // (2 * sum(eff_us))) / 100.0 END
           AS revenue_per_minute_eur,
       count(DISTINCT user_country) AS num_countries
FROM fact_measures
WHERE reason IS NOT NULL
