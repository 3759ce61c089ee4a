WITH pi AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
         c.customer_unique_id, p.product_category_name, o.order_purchase_timestamp
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
),
c AS (
  SELECT customer_unique_id, product_category_name AS category, count(*) AS items
  FROM pi WHERE product_category_name IS NOT NULL
  GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY items DESC, category) AS INTEGER) AS rank
  FROM c
)
SELECT customer_unique_id, rank, category, items,
       round_even(items * 100.0 / sum(items) OVER (PARTITION BY customer_unique_id), 2) AS share_pct
FROM r WHERE rank <= 10
