SELECT 'shop_orders' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM shop_orders
UNION ALL SELECT 'shop_customers', count(*), CAST(5 AS INTEGER) FROM shop_customers
UNION ALL SELECT 'order_items', count(*), CAST(6 AS INTEGER) FROM order_items
UNION ALL SELECT 'products', count(*), CAST(6 AS INTEGER) FROM products
UNION ALL SELECT 'order_payments', count(*), CAST(5 AS INTEGER) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), CAST(7 AS INTEGER) FROM order_reviews
UNION ALL SELECT 'sellers', count(*), CAST(4 AS INTEGER) FROM sellers
UNION ALL SELECT 'geolocation', count(*), CAST(5 AS INTEGER) FROM geolocation
UNION ALL SELECT 'category_translation', count(*), CAST(2 AS INTEGER) FROM category_translation
