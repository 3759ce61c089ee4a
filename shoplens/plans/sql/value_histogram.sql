WITH v AS (SELECT price AS x FROM order_items WHERE price IS NOT NULL AND NOT isnan(price)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CAST(CASE WHEN b.hi > b.lo THEN least(50, floor(50 * (v.x - b.lo) / (b.hi - b.lo)) + 1) ELSE 1 END AS INTEGER) AS bin,
         b.lo, b.hi
  FROM v CROSS JOIN b
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 50.0 AS lower, lo + bin * (hi - lo) / 50.0 AS upper, count(*) AS count
FROM binned GROUP BY bin, lo, hi ORDER BY bin
