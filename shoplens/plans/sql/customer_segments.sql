WITH paid AS (SELECT order_id, sum(price::DECIMAL(38,2)) AS paid FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
bought AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp::DATE AS day, coalesce(paid, 0) AS paid
  FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id) LEFT JOIN paid USING (order_id)
  WHERE o.order_purchase_timestamp IS NOT NULL
),
persons AS (
  SELECT customer_unique_id, ((SELECT max(day) FROM bought) - max(day))::INTEGER AS recency_days, count(*) AS orders, sum(paid)::DOUBLE AS revenue
  FROM bought GROUP BY 1
),
graded AS (
  SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
         (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
         (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
  FROM persons
)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM graded
