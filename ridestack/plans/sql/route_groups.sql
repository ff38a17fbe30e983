SELECT user_country,
       CAST(round(CAST(CAST(start_lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS start_lat,
       CAST(round(CAST(CAST(start_lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS start_lon,
       CAST(round(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS end_lat,
       CAST(round(CAST(CAST(end_lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS end_lon,
       count(*) AS num_trips,
       CASE WHEN count(eff_us) > 0 THEN ((200 * sum(eff_us) + count(eff_us) * 60000000) // (count(eff_us) * 120000000)) / 100.0 END
           AS avg_effective_trip_duration_min,
       CASE WHEN count(wait_us) > 0 THEN ((200 * sum(wait_us) + count(wait_us) * 60000000) // (count(wait_us) * 120000000)) / 100.0 END
           AS avg_waiting_time_min
FROM fact_measures
WHERE is_priced
GROUP BY ALL
