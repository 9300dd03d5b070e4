SELECT
    order_id,
    payment_type,
    coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS value_type_payment,
    count(payment_sequential)::INTEGER AS payment_sequential_per_type
FROM shop_payments
WHERE order_id IS NOT NULL AND payment_type IS NOT NULL
GROUP BY order_id, payment_type
