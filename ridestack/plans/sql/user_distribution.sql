WITH spending AS (
    SELECT user_id, count(DISTINCT trip_id) AS trips, sum(eur_cents) AS cents
    FROM fact_measures
    WHERE is_priced
    GROUP BY user_id
), membership AS (
    -- Every version of a rider in a country counts the rider's spending once more.
    SELECT locale_country, user_id, count(*) AS versions
    FROM dim_users
    GROUP BY locale_country, user_id
)
SELECT locale_country,
       count(*) AS num_users,
       ((200 * sum(coalesce(trips, 0)) + count(*)) // (2 * count(*))) / 100.0 AS avg_trips_per_user,
       CASE WHEN count(cents) > 0 THEN ((2 * sum(versions * cents) + count(cents)) // (2 * count(cents))) / 100.0 END
           AS avg_spent_per_user_eur
FROM membership
LEFT JOIN spending USING (user_id)
GROUP BY locale_country
ORDER BY num_users DESC
