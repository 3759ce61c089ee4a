WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
sales AS (
  SELECT i.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_timestamp,
         c.customer_unique_id, c.customer_state, i.product_id,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_display,
         i.seller_id, s.seller_state, i.price, i.freight_value,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_timestamp) / 86400e6 AS delivery_days,
         r.review_score
  FROM i JOIN o USING (order_id) JOIN shop_customers c USING (customer_id) JOIN products p USING (product_id)
  JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  LEFT JOIN r ON r.order_id = i.order_id
)
SELECT * FROM sales
