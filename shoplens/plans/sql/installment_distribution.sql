SELECT payment_installments, count(*) AS payments,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_installments) AS INTEGER) AS rank
FROM order_payments WHERE payment_installments > 0
GROUP BY payment_installments
ORDER BY rank LIMIT 10
