SELECT 'routes' AS kind, avg(start_lat) AS center_lat, avg(start_lon) AS center_lon FROM top_routes_by_country
UNION ALL
SELECT 'hotspots', avg(lat), avg(lon) FROM hotspots_start
