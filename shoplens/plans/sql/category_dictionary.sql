WITH pi AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
         c.customer_unique_id, p.product_category_name, o.order_purchase_timestamp
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
),
cat AS (SELECT DISTINCT product_category_name AS category FROM pi WHERE product_category_name IS NOT NULL),
catd AS (SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS BIGINT) AS category_code, category FROM cat),
cus AS (SELECT DISTINCT customer_unique_id FROM pi WHERE product_category_name IS NOT NULL),
cusd AS (SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) - 1 AS BIGINT) AS customer_code, customer_unique_id FROM cus),
enc AS (
  SELECT pi.order_id, pi.order_item_id, pi.product_id, pi.seller_id, pi.customer_unique_id,
         pi.product_category_name, cusd.customer_code, catd.category_code
  FROM pi JOIN cusd ON cusd.customer_unique_id = pi.customer_unique_id
  JOIN catd ON catd.category = pi.product_category_name
)
SELECT category_code, category FROM catd
