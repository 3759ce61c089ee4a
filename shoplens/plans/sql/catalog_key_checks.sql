SELECT 'orders_repeated_rows' AS "check",
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS bad_rows,
       (SELECT count(*) FROM shop_orders) AS total_rows
UNION ALL SELECT 'items_repeated_rows',
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items)
UNION ALL SELECT 'payments_repeated_rows',
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT count(*) FROM order_payments)
UNION ALL SELECT 'reviews_repeated_rows',
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'orders_without_customer',
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)),
       (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'items_without_order',
       (SELECT count(*) FROM order_items i WHERE i.order_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)),
       (SELECT count(*) FROM order_items)
UNION ALL SELECT 'items_without_product',
       (SELECT count(*) FROM order_items i WHERE i.product_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)),
       (SELECT count(*) FROM order_items)
UNION ALL SELECT 'items_without_seller',
       (SELECT count(*) FROM order_items i WHERE i.seller_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)),
       (SELECT count(*) FROM order_items)
UNION ALL SELECT 'payments_without_order',
       (SELECT count(*) FROM order_payments x WHERE x.order_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)),
       (SELECT count(*) FROM order_payments)
UNION ALL SELECT 'reviews_without_order',
       (SELECT count(*) FROM order_reviews x WHERE x.order_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)),
       (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'products_null_category',
       (SELECT count(*) FROM products WHERE product_category_name IS NULL),
       (SELECT count(*) FROM products)
UNION ALL SELECT 'products_untranslated',
       (SELECT count(*) FROM products p WHERE p.product_category_name IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM category_translation t
                          WHERE t.product_category_name = p.product_category_name)),
       (SELECT count(*) FROM products)
