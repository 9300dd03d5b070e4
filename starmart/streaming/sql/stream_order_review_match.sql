SELECT
    o.row_pos AS order_pos, r.row_pos AS review_pos, order_id, review_id, review_score,
    order_purchase_timestamp, review_answer_timestamp
FROM shop_orders o
JOIN shop_reviews r USING (order_id)
WHERE review_id IS NOT NULL
    AND review_score IS NOT NULL
    AND review_answer_timestamp
        BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 60 DAY
