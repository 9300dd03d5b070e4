-- uses: last_order_rows, distinct_reviews
SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS days_late,
    count(DISTINCT order_id) AS orders,
    count(review_id) AS reviews,
    avg(review_score) AS avg_score,
    avg((review_score <= 2)::INTEGER) AS low_score_share
FROM last_order_rows
LEFT JOIN distinct_reviews USING (order_id)
WHERE days_late IS NOT NULL
GROUP BY days_late
