SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE priced) AS trips_with_price,
       count(*) FILTER (WHERE NOT priced) AS trips_without_price,
       CASE WHEN count(*) > 0 THEN ((2 * 10000 * count(*) FILTER (WHERE priced) + count(*)) // (2 * count(*))) / 100.0 END
           AS pct_with_price
FROM trip_priced
