WITH split AS (
WITH pi AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, o.customer_id,
         c.customer_unique_id, p.product_category_name, o.order_purchase_timestamp
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  JOIN shop_customers c ON c.customer_id = o.customer_id
),
cat AS (SELECT DISTINCT product_category_name AS category FROM pi WHERE product_category_name IS NOT NULL),
catd AS (SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS BIGINT) AS category_code, category FROM cat),
cus AS (SELECT DISTINCT customer_unique_id FROM pi WHERE product_category_name IS NOT NULL),
cusd AS (SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) - 1 AS BIGINT) AS customer_code, customer_unique_id FROM cus),
enc AS (
  SELECT pi.order_id, pi.order_item_id, pi.product_id, pi.seller_id, pi.customer_unique_id,
         pi.product_category_name, cusd.customer_code, catd.category_code
  FROM pi JOIN cusd ON cusd.customer_unique_id = pi.customer_unique_id
  JOIN catd ON catd.category = pi.product_category_name
)
SELECT enc.*,
       CAST(('0x' || substr(md5(concat_ws('|', '42', order_id, CAST(order_item_id AS VARCHAR), product_id, seller_id)), 1, 8))::BIGINT AS DOUBLE)
         / 4294967296.0 < 0.2 AS is_test
FROM enc
),
persons AS (SELECT DISTINCT customer_unique_id, customer_code FROM split),
steps AS (SELECT k, sum(1 / factorial(k::INTEGER)) OVER (ORDER BY k) / exp(1) AS reached FROM range(0, 13) r(k)),
drawn AS (
  SELECT t, customer_code, category_code,
         CAST('0x' || left(md5('42|' || t || '|' || order_id || '|' || order_item_id || '|' || product_id || '|' || seller_id), 8) AS BIGINT) / 4294967296.0 AS u
  FROM split, range(1, 101) trees(t) WHERE NOT is_test
),
leaves AS (
  SELECT t, customer_code, category_code, sum((SELECT count(*) FROM steps WHERE u >= reached)) AS weight FROM drawn GROUP BY 1, 2, 3
),
shares AS (
  SELECT t, customer_code, category_code, weight / sum(weight) OVER (PARTITION BY t, customer_code) AS share FROM leaves WHERE weight > 0
),
present AS (SELECT DISTINCT t, customer_code FROM shares),
asked AS (SELECT t, customer_code AS code FROM persons, range(1, 101) trees(t)),
below AS (SELECT a.t, a.code, p.customer_code AS low FROM asked a ASOF LEFT JOIN present p ON a.t = p.t AND a.code >= p.customer_code),
near AS (
  SELECT b.t, b.code, CASE WHEN low IS NULL OR p.customer_code - b.code < b.code - low THEN p.customer_code ELSE low END AS customer_code
  FROM below b ASOF LEFT JOIN present p ON b.t = p.t AND b.code <= p.customer_code
),
scores AS (
  SELECT customer_unique_id, category_code, round(sum(share) / 100, 9) AS score
  FROM near JOIN shares USING (t, customer_code) JOIN persons ON persons.customer_code = near.code GROUP BY 1, 2
)
SELECT customer_unique_id, category_code, score FROM scores WHERE score > 0
