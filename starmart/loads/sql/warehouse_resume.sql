-- uses: loadable_payments
SELECT * REPLACE (
    payments_id::VARCHAR AS payments_id,
    value_type_payment::DECIMAL(10, 2) AS value_type_payment,
    payment_installments::VARCHAR AS payment_installments
)
FROM loadable_payments
