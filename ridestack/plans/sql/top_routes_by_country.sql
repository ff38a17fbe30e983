SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_country ORDER BY num_trips DESC, start_lat NULLS LAST,
                   start_lon NULLS LAST, end_lat NULLS LAST, end_lon NULLS LAST) AS INTEGER) AS route_rank
    FROM route_groups
) r
WHERE route_rank <= 19
