WITH tc AS (
  SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category_display
  FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT category_display, count(*) AS items,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category_display) AS INTEGER) AS rank
FROM tc WHERE category_display IS NOT NULL
GROUP BY category_display
ORDER BY rank
