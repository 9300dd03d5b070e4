-- uses: order_products
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM order_products)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b,
    orders_both * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM held a
JOIN held b ON b.order_id = a.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
