SELECT user_country,
       CAST(round(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS lat,
       CAST(round(CAST(CAST(end_lon AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS lon,
       count(*) AS num_trips
FROM fact_measures
WHERE is_priced
GROUP BY ALL
ORDER BY num_trips DESC
