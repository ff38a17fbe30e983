SELECT t.*
FROM trip_log t
JOIN (SELECT id FROM trip_log WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1) b USING (id)
ORDER BY updated_at NULLS LAST, line_no
