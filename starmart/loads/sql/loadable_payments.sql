-- uses: fato_payments, loadable_customers, loadable_orders, loadable_products
SELECT * FROM fato_payments
SEMI JOIN loadable_customers USING (customer_unique_id)
SEMI JOIN loadable_orders USING (customer_id)
SEMI JOIN loadable_products USING (product_id)
WHERE length(order_id) <= 33
    AND length(payment_type) <= 50
    AND greatest(length(payments_id::VARCHAR), length(payment_installments::VARCHAR)) <= 10
    AND abs(value_type_payment) < 100000000
