-- uses: fato_sales, fato_payments
WITH paid AS (
    SELECT DISTINCT order_id, payment_type, value_type_payment, payment_installments
    FROM fato_payments
), of_payments AS (
    SELECT payment_type, count(*) AS orders, avg(payment_installments) AS avg_installments,
        sum(value_type_payment)::DECIMAL(20, 2) AS paid_value
    FROM paid
    GROUP BY ALL
), of_lines AS (
    SELECT payment_type, sum(itens_per_order) AS items, sum(price_total) AS prices,
        sum(freight_total) AS freight
    FROM (SELECT DISTINCT ON (order_id, product_id) * FROM fato_sales)
    JOIN paid USING (order_id)
    GROUP BY ALL
), of_reviews AS (
    SELECT payment_type, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM fato_sales)
    JOIN paid USING (order_id)
    GROUP BY ALL
)
SELECT
    payment_type,
    orders,
    coalesce(items, 0)::BIGINT AS units,
    coalesce(prices, 0)::DECIMAL(20, 2) AS product_revenue,
    coalesce(freight, 0)::DECIMAL(20, 2) AS shipping_cost,
    paid_value,
    avg_score,
    avg_installments
FROM of_payments
LEFT JOIN of_lines USING (payment_type)
LEFT JOIN of_reviews USING (payment_type)
