SELECT 'start' AS kind, user_country, lat, lon, num_trips FROM hotspots_start WHERE lat IS NOT NULL AND lon IS NOT NULL
UNION ALL
SELECT 'end', user_country, lat, lon, num_trips FROM hotspots_end WHERE lat IS NOT NULL AND lon IS NOT NULL
