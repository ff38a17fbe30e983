SELECT reason, min(id) AS id
FROM trip_log
WHERE reason IN ('not_found', 'rider_cancel', 'not_shown', 'system_cancel') AND id IS NOT NULL
GROUP BY reason
