WITH inv AS (
SELECT 'shop_orders' AS table_name, 'Shop_Orders' AS display_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'Shop_Customers' AS display_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, 'Order_Items' AS display_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'Products' AS display_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM products
UNION ALL
SELECT 'order_payments' AS table_name, 'Order_Payments' AS display_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'Order_Reviews' AS display_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM order_reviews
UNION ALL
SELECT 'sellers' AS table_name, 'Sellers' AS display_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'Geolocation' AS display_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'Category_Translation' AS display_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count FROM category_translation
),
sz AS (
SELECT 'shop_orders' AS table_name, CAST(coalesce(sum(octet_length(encode(order_id))), 0) + coalesce(sum(octet_length(encode(customer_id))), 0) + coalesce(sum(octet_length(encode(order_status))), 0) + 8 * count(order_purchase_timestamp) + 8 * count(order_delivered_timestamp) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(order_id))), 0) + coalesce(sum(octet_length(encode(customer_id))), 0) + coalesce(sum(octet_length(encode(order_status))), 0) + 8 * count(order_purchase_timestamp) + 8 * count(order_delivered_timestamp)) / 1048576.0, 2) AS size_mb FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(coalesce(sum(octet_length(encode(customer_id))), 0) + coalesce(sum(octet_length(encode(customer_unique_id))), 0) + coalesce(sum(octet_length(encode(customer_zip_code))), 0) + coalesce(sum(octet_length(encode(customer_city))), 0) + coalesce(sum(octet_length(encode(customer_state))), 0) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(customer_id))), 0) + coalesce(sum(octet_length(encode(customer_unique_id))), 0) + coalesce(sum(octet_length(encode(customer_zip_code))), 0) + coalesce(sum(octet_length(encode(customer_city))), 0) + coalesce(sum(octet_length(encode(customer_state))), 0)) / 1048576.0, 2) AS size_mb FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, CAST(coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(order_item_id) + coalesce(sum(octet_length(encode(product_id))), 0) + coalesce(sum(octet_length(encode(seller_id))), 0) + 8 * count(price) + 8 * count(freight_value) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(order_item_id) + coalesce(sum(octet_length(encode(product_id))), 0) + coalesce(sum(octet_length(encode(seller_id))), 0) + 8 * count(price) + 8 * count(freight_value)) / 1048576.0, 2) AS size_mb FROM order_items
UNION ALL
SELECT 'products' AS table_name, CAST(coalesce(sum(octet_length(encode(product_id))), 0) + coalesce(sum(octet_length(encode(product_category_name))), 0) + 8 * count(product_weight_g) + 8 * count(product_length_cm) + 8 * count(product_height_cm) + 8 * count(product_width_cm) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(product_id))), 0) + coalesce(sum(octet_length(encode(product_category_name))), 0) + 8 * count(product_weight_g) + 8 * count(product_length_cm) + 8 * count(product_height_cm) + 8 * count(product_width_cm)) / 1048576.0, 2) AS size_mb FROM products
UNION ALL
SELECT 'order_payments' AS table_name, CAST(coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(payment_sequential) + coalesce(sum(octet_length(encode(payment_type))), 0) + 8 * count(payment_installments) + 8 * count(payment_value) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(payment_sequential) + coalesce(sum(octet_length(encode(payment_type))), 0) + 8 * count(payment_installments) + 8 * count(payment_value)) / 1048576.0, 2) AS size_mb FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(coalesce(sum(octet_length(encode(review_id))), 0) + coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(review_score) + coalesce(sum(octet_length(encode(review_comment_title))), 0) + coalesce(sum(octet_length(encode(review_comment_message))), 0) + 8 * count(review_creation_date) + 8 * count(review_answer_timestamp) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(review_id))), 0) + coalesce(sum(octet_length(encode(order_id))), 0) + 8 * count(review_score) + coalesce(sum(octet_length(encode(review_comment_title))), 0) + coalesce(sum(octet_length(encode(review_comment_message))), 0) + 8 * count(review_creation_date) + 8 * count(review_answer_timestamp)) / 1048576.0, 2) AS size_mb FROM order_reviews
UNION ALL
SELECT 'sellers' AS table_name, CAST(coalesce(sum(octet_length(encode(seller_id))), 0) + coalesce(sum(octet_length(encode(seller_zip_code))), 0) + coalesce(sum(octet_length(encode(seller_city))), 0) + coalesce(sum(octet_length(encode(seller_state))), 0) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(seller_id))), 0) + coalesce(sum(octet_length(encode(seller_zip_code))), 0) + coalesce(sum(octet_length(encode(seller_city))), 0) + coalesce(sum(octet_length(encode(seller_state))), 0)) / 1048576.0, 2) AS size_mb FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, CAST(coalesce(sum(octet_length(encode(geolocation_zip_code))), 0) + 8 * count(geolocation_lat) + 8 * count(geolocation_lng) + coalesce(sum(octet_length(encode(geolocation_city))), 0) + coalesce(sum(octet_length(encode(geolocation_state))), 0) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(geolocation_zip_code))), 0) + 8 * count(geolocation_lat) + 8 * count(geolocation_lng) + coalesce(sum(octet_length(encode(geolocation_city))), 0) + coalesce(sum(octet_length(encode(geolocation_state))), 0)) / 1048576.0, 2) AS size_mb FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, CAST(coalesce(sum(octet_length(encode(product_category_name))), 0) + coalesce(sum(octet_length(encode(product_category_name_english))), 0) AS BIGINT) AS bytes,
       round((coalesce(sum(octet_length(encode(product_category_name))), 0) + coalesce(sum(octet_length(encode(product_category_name_english))), 0)) / 1048576.0, 2) AS size_mb FROM category_translation
)
SELECT 'kpi' AS section, 'orders' AS item, CAST((SELECT count(*) FROM shop_orders) AS DOUBLE) AS value
UNION ALL SELECT 'kpi', 'customers', CAST((SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS DOUBLE)
UNION ALL SELECT 'kpi', 'products', CAST((SELECT count(*) FROM products) AS DOUBLE)
UNION ALL SELECT 'kpi', 'sellers', CAST((SELECT count(*) FROM sellers) AS DOUBLE)
UNION ALL SELECT 'month', coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'none'), CAST(count(*) AS DOUBLE)
          FROM shop_orders GROUP BY 2
UNION ALL SELECT 'rows', table_name, CAST(row_count AS DOUBLE) FROM inv
UNION ALL SELECT 'columns', table_name, CAST(column_count AS DOUBLE) FROM inv
UNION ALL SELECT 'size_mb', table_name, CAST(size_mb AS DOUBLE) FROM sz
