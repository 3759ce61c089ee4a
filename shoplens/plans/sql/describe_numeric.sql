SELECT 'order_item_id' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT CAST(order_item_id AS DOUBLE) AS x FROM order_items)
UNION ALL
SELECT 'price' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT CASE WHEN NOT isnan(price) THEN CAST(price AS DOUBLE) END AS x FROM order_items)
UNION ALL
SELECT 'freight_value' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT CASE WHEN NOT isnan(freight_value) THEN CAST(freight_value AS DOUBLE) END AS x FROM order_items)
