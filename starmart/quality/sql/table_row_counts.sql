-- uses: dim_customers, dim_orders, dim_products, fato_payments, fato_sales
-- uses: products_null, sales_null, payments_null
WITH sizes (table_name, row_count, complete_rows) AS (
    SELECT 'shop_customers', count(*), (
        SELECT count(*) FROM shop_customers WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', count(*), (
        SELECT count(*) FROM shop_orders WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', count(*), (
        SELECT count(*) FROM shop_order_items WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_order_items
    UNION ALL
    SELECT 'shop_payments', count(*), (
        SELECT count(*) FROM shop_payments WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_payments
    UNION ALL
    SELECT 'shop_products', count(*), (
        SELECT count(*) FROM shop_products WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_products
    UNION ALL
    SELECT 'shop_reviews', count(*), (
        SELECT count(*) FROM shop_reviews WHERE COLUMNS(*) IS NOT NULL
    ) FROM shop_reviews
    UNION ALL
    SELECT 'dim_customers', count(*), (
        SELECT count(*) FROM dim_customers WHERE COLUMNS(*) IS NOT NULL
    ) FROM dim_customers
    UNION ALL
    SELECT 'dim_orders', count(*), (
        SELECT count(*) FROM dim_orders WHERE COLUMNS(*) IS NOT NULL
    ) FROM dim_orders
    UNION ALL
    SELECT 'dim_products', count(*), (
        SELECT count(*) FROM dim_products WHERE COLUMNS(*) IS NOT NULL
    ) FROM dim_products
    UNION ALL
    SELECT 'fato_payments', count(*), (
        SELECT count(*) FROM fato_payments WHERE COLUMNS(*) IS NOT NULL
    ) FROM fato_payments
    UNION ALL
    SELECT 'fato_sales', count(*), (
        SELECT count(*) FROM fato_sales WHERE COLUMNS(*) IS NOT NULL
    ) FROM fato_sales
    UNION ALL
    SELECT 'products_null', count(*), (
        SELECT count(*) FROM products_null WHERE COLUMNS(*) IS NOT NULL
    ) FROM products_null
    UNION ALL
    SELECT 'sales_null', count(*), (
        SELECT count(*) FROM sales_null WHERE COLUMNS(*) IS NOT NULL
    ) FROM sales_null
    UNION ALL
    SELECT 'payments_null', count(*), (
        SELECT count(*) FROM payments_null WHERE COLUMNS(*) IS NOT NULL
    ) FROM payments_null
)
SELECT table_name, row_count, row_count - complete_rows AS rows_with_nulls FROM sizes
