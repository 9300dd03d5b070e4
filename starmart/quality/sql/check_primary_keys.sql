-- uses: dim_customers, dim_orders, dim_products, fato_payments, fato_sales
-- uses: products_null, sales_null, payments_null
WITH all_keys AS (
    SELECT 'dim_customers' AS table_name, [customer_unique_id] AS parts FROM dim_customers
    UNION ALL SELECT 'dim_orders', [customer_id] FROM dim_orders
    UNION ALL SELECT 'dim_products', [product_id] FROM dim_products
    UNION ALL SELECT 'fato_payments', [payments_id::VARCHAR, order_id] FROM fato_payments
    UNION ALL SELECT 'fato_sales', [sales_id::VARCHAR, order_id, review_id] FROM fato_sales
    UNION ALL SELECT 'products_null', [products_null_id::VARCHAR] FROM products_null
    UNION ALL SELECT 'sales_null', [sales_null_id::VARCHAR] FROM sales_null
    UNION ALL SELECT 'payments_null', [payments_null_id::VARCHAR] FROM payments_null
)
SELECT
    table_name,
    array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_value,
    count(*) AS row_count
FROM all_keys
GROUP BY table_name, parts
HAVING count(*) > 1 OR list_count(parts) < len(parts)
