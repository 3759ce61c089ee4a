SELECT payment_type, count(*) AS payments,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS share_pct
FROM order_payments WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY payments DESC, payment_type
