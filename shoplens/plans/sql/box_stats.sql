WITH v AS (SELECT freight_value AS x FROM order_items WHERE freight_value IS NOT NULL AND NOT isnan(freight_value)),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q.n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q CROSS JOIN v
GROUP BY q.n, q.q1, q.median, q.q3
