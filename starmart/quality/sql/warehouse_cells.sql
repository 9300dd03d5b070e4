-- uses: dim_customers, dim_orders, dim_products, fato_payments, fato_sales
-- uses: products_null, sales_null, payments_null
-- One row per value of the eight tables, as text; row_no tells a table's rows apart.
WITH all_rows AS (
    SELECT 'dim_customers' AS table_name, COLUMNS(*)::VARCHAR FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_orders' AS table_name, COLUMNS(*)::VARCHAR FROM dim_orders
    UNION ALL BY NAME SELECT 'dim_products' AS table_name, COLUMNS(*)::VARCHAR FROM dim_products
    UNION ALL BY NAME SELECT 'fato_payments' AS table_name, COLUMNS(*)::VARCHAR FROM fato_payments
    UNION ALL BY NAME SELECT 'fato_sales' AS table_name, COLUMNS(*)::VARCHAR FROM fato_sales
    UNION ALL BY NAME SELECT 'products_null' AS table_name, COLUMNS(*)::VARCHAR FROM products_null
    UNION ALL BY NAME SELECT 'sales_null' AS table_name, COLUMNS(*)::VARCHAR FROM sales_null
    UNION ALL BY NAME SELECT 'payments_null' AS table_name, COLUMNS(*)::VARCHAR FROM payments_null
)
UNPIVOT (SELECT row_number() OVER () AS row_no, * FROM all_rows)
ON COLUMNS(* EXCLUDE (row_no, table_name))
INTO NAME column_name VALUE cell
