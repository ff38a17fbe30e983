WITH v AS (
    SELECT user_country, 'price' AS measure, CAST(price AS DOUBLE) AS v
    FROM fact_trips WHERE reason IS NOT NULL AND price > 0 AND user_country IS NOT NULL
    UNION ALL
    SELECT user_country, 'price_eur', CAST(price_eur AS DOUBLE)
    FROM fact_trips WHERE reason IS NOT NULL AND price > 0 AND user_country IS NOT NULL
), q AS (
    SELECT user_country, measure, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY user_country, measure
)
SELECT q.user_country, q.measure, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (user_country, measure)
GROUP BY q.user_country, q.measure, q.n, q.q1, q.median, q.q3
ORDER BY q.user_country, q.measure
