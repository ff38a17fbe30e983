SELECT s.trip_id, s.updated_at, s.user_id, u.locale_country AS user_country
FROM staging_trips s
LEFT JOIN dim_users u
  ON s.user_id = u.user_id AND u.valid_from <= s.start_at AND (s.start_at < u.valid_to OR u.valid_to IS NULL)
