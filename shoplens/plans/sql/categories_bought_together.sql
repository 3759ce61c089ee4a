WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id) JOIN shop_customers c USING (customer_id)
  WHERE p.product_category_name IS NOT NULL
),
n AS (SELECT category, count(*) AS persons FROM b GROUP BY category),
total AS (SELECT count(DISTINCT person) AS persons FROM b)
SELECT x.category, y.category AS other_category, count(*) AS persons_both, any_value(nx.persons) AS persons_category,
       count(*) / any_value(nx.persons) AS confidence,
       count(*) / any_value(nx.persons) * any_value(total.persons) / any_value(ny.persons) AS lift
FROM b x JOIN b y ON x.person = y.person AND x.category <> y.category
JOIN n nx ON nx.category = x.category JOIN n ny ON ny.category = y.category, total
GROUP BY 1, 2
