WITH tc AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         p.product_category_name, t.product_category_name_english,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_display
  FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
s AS (
  SELECT category_display, count(*) AS items, avg(price) AS mean_price,
         quantile_cont(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price
  FROM tc WHERE category_display IS NOT NULL
  GROUP BY category_display
)
SELECT *, CAST(row_number() OVER (ORDER BY mean_price DESC, category_display) AS INTEGER) AS rank
FROM s ORDER BY rank LIMIT 10
