SELECT s.trip_id, s.updated_at, d.state AS driver_state, k.icon AS car_type
FROM staging_trips s
JOIN trip_local_calendar l USING (trip_id, updated_at)
LEFT JOIN dim_drivers d
  ON s.driver_id = d.driver_id AND d.valid_from <= l.start_at_local
 AND (l.start_at_local < d.valid_to OR d.valid_to IS NULL)
LEFT JOIN dim_cars k
  ON s.car_id = k.car_id AND k.valid_from <= l.start_at_local
 AND (l.start_at_local < k.valid_to OR k.valid_to IS NULL)
