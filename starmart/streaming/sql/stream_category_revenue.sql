-- uses: dim_products
SELECT
    product_category_name,
    count(*) AS units,
    sum(price)::DECIMAL(20, 2) AS product_revenue,
    sum(freight_value)::DECIMAL(20, 2) AS shipping_cost
FROM shop_order_items
JOIN dim_products USING (product_id)
WHERE order_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL
GROUP BY product_category_name
