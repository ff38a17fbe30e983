SELECT id, bool_or(price IS NOT NULL AND NOT isnan(price)) AS priced
FROM trip_log WHERE id IS NOT NULL GROUP BY id
