-- uses: sales_before_reviews
SELECT
    s.*, r.review_id, r.review_score, r.row_pos AS review_pos,
    s.sound AND r.review_id IS NOT NULL AND r.review_score IS NOT NULL AS complete
FROM sales_before_reviews s
LEFT JOIN shop_reviews r ON r.order_id IS NOT DISTINCT FROM s.order_id
