WITH pairs AS (
  SELECT DISTINCT c.customer_unique_id, i.product_id
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id) JOIN shop_customers c USING (customer_id)
),
buyers AS (SELECT product_id, count(*) AS buyers FROM pairs GROUP BY 1),
alike AS (
  SELECT a.product_id, b.product_id AS other, count(*) / sqrt(any_value(x.buyers) * any_value(y.buyers)) AS part
  FROM pairs a JOIN pairs b ON a.customer_unique_id = b.customer_unique_id AND a.product_id <> b.product_id
  JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id GROUP BY 1, 2
),
scored AS (SELECT customer_unique_id, other AS product_id, round(sum(part), 9) AS score FROM pairs JOIN alike USING (product_id) GROUP BY 1, 2),
candidates AS (
  SELECT p.customer_unique_id, b.product_id, b.buyers, coalesce(s.score, 0) AS score
  FROM (SELECT DISTINCT customer_unique_id FROM pairs) p CROSS JOIN buyers b LEFT JOIN scored s USING (customer_unique_id, product_id)
  ANTI JOIN pairs USING (customer_unique_id, product_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, buyers DESC, product_id)::INTEGER AS rank FROM candidates)
SELECT customer_unique_id, rank, product_id, product_category_name AS category, score, buyers
FROM ranked JOIN products USING (product_id) WHERE rank <= 5
