-- uses: fato_payments
SELECT
    payment_type,
    payment_installments,
    count(*) AS orders,
    sum(value_type_payment)::DECIMAL(20, 2) AS paid_value,
    median(value_type_payment::DOUBLE) AS median_value,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS order_share
FROM (SELECT DISTINCT ON (order_id, payment_type) * FROM fato_payments)
GROUP BY payment_type, payment_installments
