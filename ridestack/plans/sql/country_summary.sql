WITH people AS (
    SELECT locale_country AS place, 'user' AS kind, user_id AS person FROM dim_users
    UNION
    SELECT state, 'driver', driver_id FROM dim_drivers
)
SELECT user_country AS country,
       (SELECT count(*) FROM people WHERE place = user_country AND kind = 'user') AS num_users,
       (SELECT count(*) FROM people WHERE place = user_country AND kind = 'driver') AS num_drivers,
       count(DISTINCT trip_id) AS num_trips,
       CAST(sum(price_eur) AS DOUBLE) AS total_revenue_eur,
       ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 AS avg_trip_price_eur,
       CASE WHEN count(eff_us) > 0 THEN ((200 * sum(eff_us) + count(eff_us) * 60000000) // (count(eff_us) * 120000000)) / 100.0 END
           AS avg_effective_trip_duration_min,
       CASE WHEN count(wait_us) > 0 THEN ((200 * sum(wait_us) + count(wait_us) * 60000000) // (count(wait_us) * 120000000)) / 100.0 END
           AS avg_waiting_time_min
FROM fact_measures
WHERE is_priced
GROUP BY user_country
