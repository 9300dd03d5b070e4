-- uses: sales_before_reviews, sale_candidates
WITH late AS (
    SELECT * FROM shop_reviews
    WHERE order_id IS NOT NULL
        AND review_answer_timestamp > review_creation_date + INTERVAL 168 HOUR
), timely AS (
    SELECT * FROM shop_reviews ANTI JOIN late USING (row_pos)
), both_builds AS (
    SELECT order_id, false AS applied,
        sound AND review_id IS NOT NULL AND review_score IS NOT NULL AS complete
    FROM sales_before_reviews
    LEFT JOIN timely USING (order_id)
    UNION ALL
    SELECT order_id, true, complete FROM sale_candidates
)
SELECT
    order_id,
    count(*) FILTER (NOT applied AND complete) AS fact_rows_before,
    count(*) FILTER (NOT applied AND NOT complete) AS reject_rows_before,
    count(*) FILTER (applied AND complete) AS fact_rows_after,
    count(*) FILTER (applied AND NOT complete) AS reject_rows_after
FROM both_builds SEMI JOIN late USING (order_id)
GROUP BY order_id
