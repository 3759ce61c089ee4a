WITH reviews AS (SELECT row_number() OVER () AS id, * FROM order_reviews WHERE review_score IS NOT NULL),
texts AS (SELECT id, review_comment_title AS text FROM reviews UNION ALL SELECT id, review_comment_message FROM reviews),
words AS (SELECT id, regexp_extract_all(nfc_normalize(lower(text)), '\p{L}+') AS w FROM texts WHERE text IS NOT NULL),
terms AS (
  SELECT id, unnest(w) AS term FROM words
  UNION SELECT id, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) FROM words
),
spoken AS (SELECT count(*) AS n, sum(review_score) AS total FROM reviews WHERE id IN (SELECT id FROM terms))
SELECT term, count(*) AS reviews, avg(review_score) AS mean_score,
       CASE WHEN any_value(n) > count(*) THEN (any_value(total) - sum(review_score)) / (any_value(n) - count(*)) END AS other_mean_score
FROM terms JOIN reviews USING (id), spoken GROUP BY term
