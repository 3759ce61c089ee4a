WITH pi AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
         c.customer_unique_id, p.product_category_name, o.order_purchase_timestamp
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
)
SELECT DISTINCT customer_unique_id FROM pi
WHERE product_category_name IS NOT NULL AND customer_unique_id IS NOT NULL
