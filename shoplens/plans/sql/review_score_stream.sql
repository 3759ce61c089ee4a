SELECT review_score, count(*) AS reviews,
       (SELECT avg(review_score) FROM order_reviews) AS mean_score
FROM order_reviews WHERE review_score IS NOT NULL
GROUP BY review_score ORDER BY review_score
