-- uses: sales_star, fato_payments
WITH sales AS (
    SELECT *, hour(order_purchase_timestamp)::INTEGER AS purchase_hour
    FROM sales_star
), sold_orders AS (
    SELECT DISTINCT purchase_hour, order_id, paid_value FROM sales
), of_orders AS (
    SELECT purchase_hour, count(*) AS orders,
        sum(paid_value)::DECIMAL(20, 2) AS paid_value
    FROM sold_orders
    GROUP BY ALL
), of_lines AS (
    SELECT purchase_hour, sum(itens_per_order)::BIGINT AS units,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue,
        sum(freight_total)::DECIMAL(20, 2) AS shipping_cost
    FROM (SELECT DISTINCT ON (purchase_hour, order_id, product_id) * FROM sales)
    GROUP BY ALL
), of_reviews AS (
    SELECT purchase_hour, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT purchase_hour, order_id, review_id, review_score FROM sales)
    GROUP BY ALL
), of_payments AS (
    SELECT purchase_hour, avg(payment_installments) AS avg_installments
    FROM (SELECT DISTINCT order_id, payment_type, payment_installments FROM fato_payments)
    JOIN sold_orders USING (order_id)
    GROUP BY ALL
)
SELECT purchase_hour,
    orders, units, product_revenue, shipping_cost, paid_value, avg_score, avg_installments
FROM of_orders
JOIN of_lines USING (purchase_hour)
JOIN of_reviews USING (purchase_hour)
LEFT JOIN of_payments USING (purchase_hour)
