SELECT trip_id, updated_at, reason, price, exchange_rate,
       CAST(round(price * exchange_rate * 0.01, 2) AS DECIMAL(18, 2)) AS price_eur
FROM (
    SELECT s.trip_id, s.updated_at,
           nullif(trim(s.reason, ' '), '') AS reason,
           CASE WHEN nullif(trim(s.reason, ' '), '') IS NOT NULL THEN s.price END AS price,
           CAST(CASE c.user_country WHEN 'AR' THEN 0.001 WHEN 'CO' THEN 0.00023 WHEN 'MX' THEN 0.051
                                    WHEN 'CL' THEN 0.001 WHEN 'PE' THEN 0.25 WHEN 'EC' THEN 0.93
                                    WHEN 'ES' THEN 1.0 ELSE 1.0 END AS DECIMAL(9, 6)) AS exchange_rate
    FROM staging_trips s
    JOIN trip_user_country c USING (trip_id, updated_at)
) t
