-- uses: fato_sales, sales_null
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN EXISTS (
                FROM fato_sales f WHERE f.order_id = i.order_id AND f.product_id = i.product_id
            ) THEN 'in_fact'
            WHEN EXISTS (
                FROM sales_null r WHERE r.order_id = i.order_id AND r.product_id = i.product_id
            ) THEN 'rejected'
            ELSE 'no_order'
        END AS outcome
    FROM shop_order_items i
)
SELECT
    outcome,
    count(*) AS units,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS product_revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS shipping_cost
FROM judged
GROUP BY outcome
