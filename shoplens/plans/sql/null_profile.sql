SELECT * FROM (
SELECT 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_id IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round(count(*) FILTER (WHERE order_id IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_score IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'review_comment_title' AS column_name, count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_comment_title IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'review_comment_message' AS column_name, count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_comment_message IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_creation_date IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
UNION ALL
SELECT 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count,
       round(count(*) FILTER (WHERE review_answer_timestamp IS NULL) * 100.0 / count(*), 2) AS null_pct FROM order_reviews
) WHERE null_count > 0
ORDER BY null_count DESC, column_name
