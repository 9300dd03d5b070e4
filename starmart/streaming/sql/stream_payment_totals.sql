-- uses: payments_by_type
SELECT order_id, payment_type, value_type_payment, payment_sequential_per_type, payment_installments
FROM payments_by_type
WHERE order_id IS NOT NULL AND payment_type IS NOT NULL
