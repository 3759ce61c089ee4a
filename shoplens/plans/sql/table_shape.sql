SELECT 'order_items' AS table_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE order_item_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE seller_id IS NULL) + count(*) FILTER (WHERE (price IS NULL OR isnan(price))) + count(*) FILTER (WHERE (freight_value IS NULL OR isnan(freight_value))) AS BIGINT) AS null_cells FROM order_items
