WITH s AS (
  SELECT product_id, count(*) AS items, sum(CAST(price AS DECIMAL(18, 2))) AS revenue
  FROM order_items GROUP BY product_id
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY items DESC, revenue DESC, product_id) AS INTEGER) AS rank
  FROM s ORDER BY rank LIMIT 10
)
SELECT top.product_id,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_display,
       top.items, CAST(top.revenue AS DOUBLE) AS revenue, top.rank
FROM top
LEFT JOIN products p ON p.product_id = top.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
ORDER BY top.rank
