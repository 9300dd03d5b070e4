-- uses: dim_customers, dim_orders, dim_products, fato_payments, fato_sales
WITH facts AS (
    SELECT 'fato_payments' AS table_name, customer_unique_id, customer_id, product_id
    FROM fato_payments
    UNION ALL
    SELECT 'fato_sales', customer_unique_id, customer_id, product_id FROM fato_sales
), missing AS (
    SELECT table_name, 'customer_unique_id' AS column_name, customer_unique_id AS missing_value
    FROM facts ANTI JOIN dim_customers USING (customer_unique_id)
    UNION ALL
    SELECT table_name, 'customer_id', customer_id
    FROM facts ANTI JOIN dim_orders USING (customer_id)
    UNION ALL
    SELECT table_name, 'product_id', product_id
    FROM facts ANTI JOIN dim_products USING (product_id)
)
SELECT *, count(*) AS row_count FROM missing WHERE missing_value IS NOT NULL GROUP BY ALL
