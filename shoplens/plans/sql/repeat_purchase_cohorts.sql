WITH o AS (
  SELECT customer_unique_id AS person, order_purchase_timestamp AS ts, order_id
  FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
),
paid AS (SELECT order_id, sum(CAST(price AS DECIMAL(38, 2))) AS paid FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
f AS (SELECT person, min(ts) AS first_ts FROM o GROUP BY person),
size AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_persons FROM f GROUP BY 1),
b AS (
  SELECT strftime(first_ts, '%Y-%m') AS cohort_month, CAST(date_diff('month', first_ts, ts) AS INTEGER) AS months_later, person, paid
  FROM o JOIN f USING (person) LEFT JOIN paid USING (order_id)
)
SELECT cohort_month, months_later, any_value(cohort_persons) AS cohort_persons, count(DISTINCT person) AS active_persons,
       count(DISTINCT person) / any_value(cohort_persons) AS active_share, count(*) AS orders,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) AS revenue
FROM b JOIN size USING (cohort_month) GROUP BY 1, 2
