SELECT user_id, user_country,
       count(DISTINCT trip_id) AS total_trips,
       CAST(sum(price_eur) AS DOUBLE) AS total_spent_eur,
       ((2 * sum(eur_cents) + count(eur_cents)) // (2 * count(eur_cents))) / 100.0 AS avg_spent_per_trip_eur,
       min(created_at) AS first_trip_date,
       max(updated_at) AS last_trip_date
FROM fact_measures
WHERE is_priced
GROUP BY user_id, user_country
ORDER BY total_spent_eur DESC
