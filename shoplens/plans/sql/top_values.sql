SELECT customer_city AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, customer_city) AS INTEGER) AS rank
FROM shop_customers WHERE customer_city IS NOT NULL
GROUP BY customer_city
ORDER BY rank LIMIT 10
