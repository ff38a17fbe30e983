SELECT s.trip_id,
       l.created_at_local AS created_at, l.updated_at_local AS updated_at, l.start_at_local AS start_at,
       l.week_day, l.start_day, l.start_date, l.start_month, l.start_year, l.start_hour,
       s.driver_id, s.car_id, s.user_id, p.reason,
       s.stops[1].loc[1] AS start_lat, s.stops[1].loc[2] AS start_lon,
       s.stops[2].loc[1] AS end_lat, s.stops[2].loc[2] AS end_lon,
       CASE WHEN s.reason IS NOT NULL THEN d.trip_duration_minutes END AS trip_duration_minutes,
       CASE WHEN s.reason IS NOT NULL THEN d.effective_trip_duration_minutes END AS effective_trip_duration_minutes,
       CASE WHEN s.reason IS NOT NULL THEN d.waiting_time_minutes END AS waiting_time_minutes,
       p.price, p.exchange_rate, p.price_eur,
       c.user_country, dc.driver_state, dc.car_type
FROM staging_trips s
JOIN trip_local_calendar l USING (trip_id, updated_at)
JOIN trip_price_eur p USING (trip_id, updated_at)
JOIN trip_user_country c USING (trip_id, updated_at)
JOIN trip_driver_car dc USING (trip_id, updated_at)
LEFT JOIN trip_durations d USING (trip_id)
