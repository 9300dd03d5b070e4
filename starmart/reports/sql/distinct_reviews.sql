SELECT DISTINCT order_id, review_id, review_score
FROM shop_reviews
WHERE order_id IS NOT NULL AND review_id IS NOT NULL AND review_score IS NOT NULL
