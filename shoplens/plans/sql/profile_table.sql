SELECT 'product_id' AS column_name, 'string' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE product_id IS NULL) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_id) FROM products) AS distinct_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max,
       (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS top_value,
       (SELECT count(*) FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS top_count
UNION ALL
SELECT 'product_category_name' AS column_name, 'string' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE product_category_name IS NULL) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE product_category_name IS NULL) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_category_name) FROM products) AS distinct_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max,
       (SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1) AS top_value,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1) AS top_count
UNION ALL
SELECT 'product_weight_g' AS column_name, 'double' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE (product_weight_g IS NULL OR isnan(product_weight_g))) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_weight_g) FROM products) AS distinct_count,
       (SELECT avg(x) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS mean, (SELECT stddev_samp(x) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS stddev,
       (SELECT min(x) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS min, (SELECT quantile_cont(x, 0.25) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS q1,
       (SELECT quantile_cont(x, 0.5) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS median, (SELECT quantile_cont(x, 0.75) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS q3,
       (SELECT max(x) FROM (SELECT CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END AS x FROM products)) AS max,
       CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count
UNION ALL
SELECT 'product_length_cm' AS column_name, 'double' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE (product_length_cm IS NULL OR isnan(product_length_cm))) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_length_cm) FROM products) AS distinct_count,
       (SELECT avg(x) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS mean, (SELECT stddev_samp(x) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS stddev,
       (SELECT min(x) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS min, (SELECT quantile_cont(x, 0.25) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS q1,
       (SELECT quantile_cont(x, 0.5) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS median, (SELECT quantile_cont(x, 0.75) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS q3,
       (SELECT max(x) FROM (SELECT CASE WHEN NOT isnan(product_length_cm) THEN CAST(product_length_cm AS DOUBLE) END AS x FROM products)) AS max,
       CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count
UNION ALL
SELECT 'product_height_cm' AS column_name, 'double' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE (product_height_cm IS NULL OR isnan(product_height_cm))) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_height_cm) FROM products) AS distinct_count,
       (SELECT avg(x) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS mean, (SELECT stddev_samp(x) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS stddev,
       (SELECT min(x) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS min, (SELECT quantile_cont(x, 0.25) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS q1,
       (SELECT quantile_cont(x, 0.5) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS median, (SELECT quantile_cont(x, 0.75) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS q3,
       (SELECT max(x) FROM (SELECT CASE WHEN NOT isnan(product_height_cm) THEN CAST(product_height_cm AS DOUBLE) END AS x FROM products)) AS max,
       CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count
UNION ALL
SELECT 'product_width_cm' AS column_name, 'double' AS data_type, (SELECT count(*) FROM products) AS row_count,
       (SELECT count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) FROM products) AS null_count,
       (SELECT round(count(*) FILTER (WHERE (product_width_cm IS NULL OR isnan(product_width_cm))) * 100.0 / count(*), 2) FROM products) AS null_pct,
       (SELECT count(DISTINCT product_width_cm) FROM products) AS distinct_count,
       (SELECT avg(x) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS mean, (SELECT stddev_samp(x) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS stddev,
       (SELECT min(x) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS min, (SELECT quantile_cont(x, 0.25) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS q1,
       (SELECT quantile_cont(x, 0.5) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS median, (SELECT quantile_cont(x, 0.75) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS q3,
       (SELECT max(x) FROM (SELECT CASE WHEN NOT isnan(product_width_cm) THEN CAST(product_width_cm AS DOUBLE) END AS x FROM products)) AS max,
       CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count
