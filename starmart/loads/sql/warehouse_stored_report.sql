-- uses: loadable_sales, loadable_payments
WITH sales AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM loadable_sales
    JOIN loadable_customers USING (customer_unique_id)
    JOIN loadable_orders USING (customer_id)
), sold_orders AS (
    SELECT DISTINCT customer_state, purchase_month, order_id, paid_value FROM sales
), of_orders AS (
    SELECT customer_state, purchase_month, count(*) AS orders,
        sum(paid_value)::DECIMAL(20, 2) AS paid_value
    FROM sold_orders
    GROUP BY ALL
), of_lines AS (
    SELECT customer_state, purchase_month, sum(itens_per_order)::BIGINT AS units,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue,
        sum(freight_total)::DECIMAL(20, 2) AS shipping_cost
    FROM (SELECT DISTINCT ON (customer_state, purchase_month, order_id, product_id) * FROM sales)
    GROUP BY ALL
), of_reviews AS (
    SELECT customer_state, purchase_month, avg(review_score) AS avg_score
    FROM (
        SELECT DISTINCT customer_state, purchase_month, order_id, review_id, review_score FROM sales
    )
    GROUP BY ALL
), of_payments AS (
    SELECT customer_state, purchase_month, avg(payment_installments) AS avg_installments
    FROM (SELECT DISTINCT order_id, payment_type, payment_installments FROM loadable_payments)
    JOIN sold_orders USING (order_id)
    GROUP BY ALL
)
SELECT customer_state, purchase_month,
    orders, product_revenue, shipping_cost, paid_value, avg_score, avg_installments
FROM of_orders
JOIN of_lines USING (customer_state, purchase_month)
JOIN of_reviews USING (customer_state, purchase_month)
LEFT JOIN of_payments USING (customer_state, purchase_month)
