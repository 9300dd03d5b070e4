SELECT review_id AS id_review, review_score
FROM shop_reviews
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_pos) = 1
