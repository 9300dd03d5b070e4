SELECT
    row_pos, order_id, payment_type, payment_installments,
    if(keyed, coalesce(sum(payment_value) OVER pair, 0), NULL)::DECIMAL(20, 2)
        AS value_type_payment,
    if(keyed, count(payment_sequential) OVER pair, NULL)::INTEGER AS payment_sequential_per_type
FROM (SELECT *, order_id IS NOT NULL AND payment_type IS NOT NULL AS keyed FROM shop_payments)
WINDOW pair AS (PARTITION BY order_id, payment_type)
QUALIFY row_number() OVER (PARTITION BY order_id, payment_type ORDER BY row_pos) = 1
