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
),
named AS (
  SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_state AS state, category_display AS category FROM sales
),
orders AS (
  SELECT l.level, CASE WHEN l.m THEN month END AS month, CASE WHEN l.s THEN state END AS state,
         CASE WHEN l.c THEN category END AS category, order_id, count(*) AS items, sum(CAST(price AS DECIMAL(38, 2))) AS revenue,
         any_value(delivery_days) AS delivery_days, any_value(review_score) AS review_score
  FROM named, (VALUES ('all', false, false, false), ('month', true, false, false), ('state', false, true, false),
    ('category', false, false, true), ('month+state', true, true, false), ('month+category', true, false, true),
    ('state+category', false, true, true), ('month+state+category', true, true, true)) l(level, m, s, c)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT level, month, state, category, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items, CAST(sum(revenue) AS DOUBLE) AS revenue,
       avg(delivery_days) AS mean_delivery_days, avg(review_score) AS mean_review_score
FROM orders GROUP BY 1, 2, 3, 4
