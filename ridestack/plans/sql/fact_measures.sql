SELECT f.*,
       reason IS NOT NULL AND price IS NOT NULL AS is_priced,
       CAST(price_eur * 100 AS HUGEINT) AS eur_cents,
       CAST(round(effective_trip_duration_minutes * 60000000) AS HUGEINT) AS eff_us,
       CAST(round(waiting_time_minutes * 60000000) AS HUGEINT) AS wait_us
FROM fact_trips f
