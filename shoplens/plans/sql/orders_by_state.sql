SELECT c.customer_state, count(*) AS orders,
       CAST(row_number() OVER (ORDER BY count(*) DESC, c.customer_state) AS INTEGER) AS rank
FROM shop_orders o
JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE c.customer_state IS NOT NULL
GROUP BY c.customer_state
ORDER BY rank
