-- uses: sale_candidates
SELECT
    row_number() OVER (
        ORDER BY order_pos, item_pos, review_pos, product_pos, customer_pos
    ) AS sales_id,
    order_id, review_id, customer_id, customer_unique_id, product_id, price, freight_value,
    itens_per_order, price_total, freight_total, paid_value, review_score
FROM sale_candidates
WHERE complete
