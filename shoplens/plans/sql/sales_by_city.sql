WITH paid AS (SELECT order_id, sum(price::DECIMAL(38,2)) AS paid FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
bought AS (
  SELECT c.*, o.order_id, coalesce(paid, 0) AS paid,
         nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '') AS city
  FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id) LEFT JOIN paid USING (order_id)
)
SELECT customer_state, city, count(DISTINCT customer_city) AS spellings, count(DISTINCT customer_unique_id) AS persons,
       count(DISTINCT order_id) AS orders, sum(paid)::DOUBLE AS revenue
FROM bought GROUP BY ALL
