-- uses: fato_sales, dim_order_customers, fato_payments
WITH sales AS (
    SELECT *
    FROM fato_sales
    JOIN dim_order_customers USING (customer_id, customer_unique_id)
), sold_orders AS (
    SELECT DISTINCT customer_state, order_id, paid_value FROM sales
), of_orders AS (
    SELECT customer_state, count(*) AS orders,
        sum(paid_value)::DECIMAL(20, 2) AS paid_value
    FROM sold_orders
    GROUP BY ALL
), of_lines AS (
    SELECT customer_state, sum(itens_per_order)::BIGINT AS units,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue,
        sum(freight_total)::DECIMAL(20, 2) AS shipping_cost
    FROM (SELECT DISTINCT ON (customer_state, order_id, product_id) * FROM sales)
    GROUP BY ALL
), of_reviews AS (
    SELECT customer_state, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT customer_state, order_id, review_id, review_score FROM sales)
    GROUP BY ALL
), of_payments AS (
    SELECT customer_state, avg(payment_installments) AS avg_installments
    FROM (SELECT DISTINCT order_id, payment_type, payment_installments FROM fato_payments)
    JOIN sold_orders USING (order_id)
    GROUP BY ALL
)
SELECT o.customer_state,
    orders, units, product_revenue, shipping_cost, paid_value, avg_score, avg_installments
FROM of_orders o
JOIN of_lines l ON l.customer_state IS NOT DISTINCT FROM o.customer_state
JOIN of_reviews r ON r.customer_state IS NOT DISTINCT FROM o.customer_state
LEFT JOIN of_payments p ON p.customer_state IS NOT DISTINCT FROM o.customer_state
