WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_timestamp
  FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_timestamp IS NOT NULL
),
x AS (
  SELECT c.customer_state,
         CAST(epoch_us(d.order_delivered_timestamp) - epoch_us(d.order_purchase_timestamp) AS DOUBLE)
           / 1e6 / 86400.0 AS days
  FROM d JOIN shop_customers c ON c.customer_id = d.customer_id
  WHERE c.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS delivered_orders, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days
FROM x GROUP BY customer_state ORDER BY customer_state
