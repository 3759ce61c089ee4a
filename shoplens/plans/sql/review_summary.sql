SELECT avg(review_score) AS mean_score, count(*) AS reviews FROM order_reviews
