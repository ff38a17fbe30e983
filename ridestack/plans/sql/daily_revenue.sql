SELECT trip_date, num_trips, total_revenue_eur, avg_trip_price_eur
FROM revenue_over_time
WHERE aggregation_level = 'daily'
ORDER BY trip_date
