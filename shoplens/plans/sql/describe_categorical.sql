SELECT 'customer_id' AS column_name, (SELECT count(customer_id) FROM shop_customers) AS count,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS distinct_count,
       (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS top_value,
       (SELECT count(*) FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS top_count
UNION ALL
SELECT 'customer_unique_id' AS column_name, (SELECT count(customer_unique_id) FROM shop_customers) AS count,
       (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS distinct_count,
       (SELECT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id LIMIT 1) AS top_value,
       (SELECT count(*) FROM shop_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id LIMIT 1) AS top_count
UNION ALL
SELECT 'customer_zip_code' AS column_name, (SELECT count(customer_zip_code) FROM shop_customers) AS count,
       (SELECT count(DISTINCT customer_zip_code) FROM shop_customers) AS distinct_count,
       (SELECT customer_zip_code FROM shop_customers WHERE customer_zip_code IS NOT NULL GROUP BY customer_zip_code ORDER BY count(*) DESC, customer_zip_code LIMIT 1) AS top_value,
       (SELECT count(*) FROM shop_customers WHERE customer_zip_code IS NOT NULL GROUP BY customer_zip_code ORDER BY count(*) DESC, customer_zip_code LIMIT 1) AS top_count
UNION ALL
SELECT 'customer_city' AS column_name, (SELECT count(customer_city) FROM shop_customers) AS count,
       (SELECT count(DISTINCT customer_city) FROM shop_customers) AS distinct_count,
       (SELECT customer_city FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city LIMIT 1) AS top_value,
       (SELECT count(*) FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city LIMIT 1) AS top_count
UNION ALL
SELECT 'customer_state' AS column_name, (SELECT count(customer_state) FROM shop_customers) AS count,
       (SELECT count(DISTINCT customer_state) FROM shop_customers) AS distinct_count,
       (SELECT customer_state FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1) AS top_value,
       (SELECT count(*) FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1) AS top_count
