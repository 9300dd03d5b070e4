-- uses: fato_sales, loadable_customers, loadable_orders, loadable_products
SELECT * FROM fato_sales
SEMI JOIN loadable_customers USING (customer_unique_id)
SEMI JOIN loadable_orders USING (customer_id)
SEMI JOIN loadable_products USING (product_id)
WHERE greatest(length(order_id), length(review_id)) <= 33
    AND length(review_score::VARCHAR) <= 10
    AND greatest(abs(price_total), abs(freight_total), abs(paid_value)) < 100000000
