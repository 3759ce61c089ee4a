WITH tc AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         p.product_category_name, t.product_category_name_english,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_display
  FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
top AS (
  SELECT category_display FROM tc WHERE category_display IS NOT NULL
  GROUP BY category_display ORDER BY avg(price) DESC, category_display LIMIT 10
),
q AS (
  SELECT category_display, count(*) AS n, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM tc WHERE category_display IN (SELECT category_display FROM top)
  GROUP BY category_display
)
SELECT q.category_display, q.n, q.q1, q.median, q.q3,
       min(tc.price) FILTER (WHERE tc.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(tc.price) FILTER (WHERE tc.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE tc.price < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR tc.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN tc ON tc.category_display = q.category_display
GROUP BY q.category_display, q.n, q.q1, q.median, q.q3
