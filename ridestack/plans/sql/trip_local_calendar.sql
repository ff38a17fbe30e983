SELECT trip_id, updated_at, created_at_local, updated_at_local, start_at_local,
       CAST(isodow(start_at_local) AS INTEGER) AS week_day,
       CAST(start_at_local AS DATE) AS start_day,
       CAST(day(start_at_local) AS INTEGER) AS start_date,
       CAST(month(start_at_local) AS INTEGER) AS start_month,
       CAST(year(start_at_local) AS INTEGER) AS start_year,
       CAST(hour(start_at_local) AS INTEGER) AS start_hour
FROM (
    SELECT s.trip_id, s.updated_at,
           s.created_at + to_hours(o.h) AS created_at_local,
           s.updated_at + to_hours(o.h) AS updated_at_local,
           s.start_at + to_hours(o.h) AS start_at_local
    FROM staging_trips s
    JOIN trip_user_country c USING (trip_id, updated_at)
    CROSS JOIN LATERAL (
        SELECT CASE c.user_country WHEN 'AR' THEN -3 WHEN 'CO' THEN -5 WHEN 'MX' THEN -6 WHEN 'CL' THEN -4
                                   WHEN 'PE' THEN -5 WHEN 'EC' THEN -5 WHEN 'ES' THEN 1 ELSE 0 END AS h
    ) o
) t
