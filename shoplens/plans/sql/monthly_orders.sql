SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS orders
FROM shop_orders
GROUP BY 1
ORDER BY 1 NULLS LAST
