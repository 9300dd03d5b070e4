-- uses: payment_candidates
SELECT
    row_number() OVER (
        ORDER BY payment_pos, order_pos, customer_pos, item_pos, product_pos
    ) AS payments_null_id,
    order_id, customer_id, customer_unique_id, product_id, payment_installments, payment_type,
    value_type_payment, product_category_name, payment_sequential_per_type
FROM payment_candidates
WHERE NOT complete
