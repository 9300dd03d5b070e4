-- uses: payment_candidates
SELECT
    row_number() OVER (
        ORDER BY payment_pos, order_pos, customer_pos, item_pos, product_pos
    ) AS payments_id,
    order_id, customer_unique_id, customer_id, product_id, payment_type, value_type_payment,
    payment_installments, payment_sequential_per_type
FROM payment_candidates
WHERE complete
