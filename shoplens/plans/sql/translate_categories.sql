WITH tc AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         p.product_category_name, t.product_category_name_english,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_display
  FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT * FROM tc
