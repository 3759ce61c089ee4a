SELECT payment_type,
       CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_value,
       avg(payment_value) AS mean_value, count(payment_value) AS value_count
FROM order_payments WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY payment_type
