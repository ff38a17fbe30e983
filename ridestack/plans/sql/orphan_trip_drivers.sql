SELECT DISTINCT t.driver
FROM trip_log t
WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.id = t.driver)
