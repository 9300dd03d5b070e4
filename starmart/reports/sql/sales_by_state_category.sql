-- uses: sales_star
SELECT
    customer_state,
    product_category_name,
    count(DISTINCT order_id) AS orders,
    sum(itens_per_order)::BIGINT AS units,
    sum(price_total)::DECIMAL(20, 2) AS product_revenue,
    sum(freight_total)::DECIMAL(20, 2) AS shipping_cost
FROM (SELECT DISTINCT ON (customer_state, order_id, product_id) * FROM sales_star)
GROUP BY ALL
