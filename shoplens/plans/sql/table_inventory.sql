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
