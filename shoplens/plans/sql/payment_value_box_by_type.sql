WITH v AS (
  SELECT payment_type, payment_value AS x FROM order_payments
  WHERE payment_type IS NOT NULL AND payment_value IS NOT NULL AND NOT isnan(payment_value)
),
q AS (
  SELECT payment_type, count(*) AS n, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY payment_type
)
SELECT q.payment_type, q.n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.payment_type = q.payment_type
GROUP BY q.payment_type, q.n, q.q1, q.median, q.q3
ORDER BY q.payment_type
