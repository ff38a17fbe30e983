SELECT start_hour, num_trips,
       CASE WHEN max(num_trips) OVER () = min(num_trips) OVER () THEN 0.0
            ELSE (num_trips - min(num_trips) OVER ()) / (max(num_trips) OVER () - min(num_trips) OVER ()) END AS intensity
FROM trips_by_hour
