WITH v AS (
    SELECT start_hour, waiting_time_minutes AS v
    FROM fact_trips
    WHERE reason IS NOT NULL AND waiting_time_minutes < 60 AND start_hour IS NOT NULL
), q AS (
    SELECT start_hour, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY start_hour
)
SELECT q.start_hour, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (start_hour)
GROUP BY q.start_hour, q.n, q.q1, q.median, q.q3
ORDER BY q.start_hour
