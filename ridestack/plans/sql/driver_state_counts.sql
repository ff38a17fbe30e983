SELECT state, count(*) AS n FROM drivers GROUP BY state
