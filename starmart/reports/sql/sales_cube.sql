-- uses: dated_sales
WITH lines AS (
    SELECT
        customer_state, product_category_name, purchase_month, order_id, paid_value,
        itens_per_order, price_total, freight_total
    FROM dated_sales
    GROUP BY
        CUBE (customer_state, product_category_name, purchase_month),
        order_id, product_id, paid_value, itens_per_order, price_total, freight_total
), sold_orders AS (
    SELECT
        customer_state, product_category_name, purchase_month, order_id, paid_value,
        sum(itens_per_order) AS items, sum(price_total) AS prices, sum(freight_total) AS freight
    FROM lines
    GROUP BY ALL
)
SELECT
    customer_state,
    product_category_name,
    purchase_month,
    count(*) AS orders,
    sum(items)::BIGINT AS units,
    sum(prices)::DECIMAL(20, 2) AS product_revenue,
    sum(freight)::DECIMAL(20, 2) AS shipping_cost,
    sum(paid_value)::DECIMAL(20, 2) AS paid_value
FROM sold_orders
GROUP BY ALL
