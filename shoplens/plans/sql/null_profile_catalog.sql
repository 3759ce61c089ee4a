SELECT * FROM (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_status IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_timestamp' AS column_name, count(*) FILTER (WHERE order_delivered_timestamp IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_delivered_timestamp IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_unique_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code' AS column_name, count(*) FILTER (WHERE customer_zip_code IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_zip_code IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_city IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS null_count,
       round(count(*) FILTER (WHERE customer_state IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_item_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE product_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE seller_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE (price IS NULL OR isnan(price))) AS null_count,
       round(count(*) FILTER (WHERE (price IS NULL OR isnan(price))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) AS null_count,
       round(count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE product_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count,
       round(count(*) FILTER (WHERE product_category_name IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) AS null_count,
       round(count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) AS null_count,
       round(count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) AS null_count,
       round(count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) AS null_count,
       round(count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM products
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count,
       round(count(*) FILTER (WHERE payment_sequential IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS null_count,
       round(count(*) FILTER (WHERE payment_type IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count,
       round(count(*) FILTER (WHERE payment_installments IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE (payment_value IS NULL OR isnan(payment_value))) AS null_count,
       round(count(*) FILTER (WHERE (payment_value IS NULL OR isnan(payment_value))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_score IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_comment_title IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_comment_message IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_creation_date IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_answer_timestamp IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE seller_id IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code' AS column_name, count(*) FILTER (WHERE seller_zip_code IS NULL) AS null_count,
       round(count(*) FILTER (WHERE seller_zip_code IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) FILTER (WHERE seller_city IS NULL) AS null_count,
       round(count(*) FILTER (WHERE seller_city IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL) AS null_count,
       round(count(*) FILTER (WHERE seller_state IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code' AS column_name, count(*) FILTER (WHERE geolocation_zip_code IS NULL) AS null_count,
       round(count(*) FILTER (WHERE geolocation_zip_code IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) FILTER (WHERE (geolocation_lat IS NULL OR isnan(geolocation_lat))) AS null_count,
       round(count(*) FILTER (WHERE (geolocation_lat IS NULL OR isnan(geolocation_lat))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) FILTER (WHERE (geolocation_lng IS NULL OR isnan(geolocation_lng))) AS null_count,
       round(count(*) FILTER (WHERE (geolocation_lng IS NULL OR isnan(geolocation_lng))) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) FILTER (WHERE geolocation_city IS NULL) AS null_count,
       round(count(*) FILTER (WHERE geolocation_city IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) FILTER (WHERE geolocation_state IS NULL) AS null_count,
       round(count(*) FILTER (WHERE geolocation_state IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count,
       round(count(*) FILTER (WHERE product_category_name IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE product_category_name_english IS NULL) AS null_count,
       round(count(*) FILTER (WHERE product_category_name_english IS NULL) * 100.0 / count(*), 2) AS null_pct, count(*) AS row_count FROM category_translation
) WHERE null_count > 0
