-- uses: sale_candidates
SELECT
    row_number() OVER (
        ORDER BY order_pos, item_pos, review_pos, product_pos, customer_pos
    ) AS sales_null_id,
    order_id, review_id, customer_id, customer_unique_id, product_id, price, freight_value,
    price_total, freight_total, itens_per_order, paid_value, review_score, product_category_name
FROM sale_candidates
WHERE NOT complete
