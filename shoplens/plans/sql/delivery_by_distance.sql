WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
sales AS (
  SELECT i.order_id, i.order_item_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_timestamp,
         c.customer_unique_id, c.customer_state, i.product_id,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_display,
         i.seller_id, s.seller_state, i.price, i.freight_value, c.customer_zip_code, s.seller_zip_code,
         date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_timestamp) / 86400e6 AS delivery_days,
         r.review_score
  FROM i JOIN o USING (order_id) JOIN shop_customers c USING (customer_id) JOIN products p USING (product_id)
  JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  LEFT JOIN r ON r.order_id = i.order_id
),
readings AS (SELECT DISTINCT * FROM geolocation),
areas AS (
  SELECT left(geolocation_zip_code, digits) AS area, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM readings, (VALUES (2), (3)) d(digits) GROUP BY 1
),
placed AS (
  SELECT sales.*, radians(coalesce(c3.lat, c2.lat)) AS lat1, radians(coalesce(c3.lng, c2.lng)) AS lng1,
         radians(coalesce(s3.lat, s2.lat)) AS lat2, radians(coalesce(s3.lng, s2.lng)) AS lng2
  FROM sales
  LEFT JOIN areas c3 ON c3.area = left(customer_zip_code, 3) LEFT JOIN areas c2 ON c2.area = left(customer_zip_code, 2)
  LEFT JOIN areas s3 ON s3.area = left(seller_zip_code, 3) LEFT JOIN areas s2 ON s2.area = left(seller_zip_code, 2)
)
SELECT (floor(2 * 6371 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2)) / 100) * 100)::INTEGER AS km_from,
       count(*) AS items, avg(freight_value) AS mean_freight, count(delivery_days) AS delivered_items, avg(delivery_days) AS mean_delivery_days
FROM placed GROUP BY 1
