SELECT * FROM fact_trips WHERE reason IS NOT NULL
