SELECT (SELECT count(*) FROM shop_orders) AS orders,
       (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS customers,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM sellers) AS sellers
