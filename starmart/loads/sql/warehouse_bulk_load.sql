-- uses: loadable_sales, loadable_payments, table_row_counts, oversized_cells
WITH loaded (table_name, amount) AS (
    SELECT 'dim_customers', 0 FROM loadable_customers
    UNION ALL SELECT 'dim_orders', 0 FROM loadable_orders
    UNION ALL SELECT 'dim_products', 0 FROM loadable_products
    UNION ALL SELECT 'fato_payments', value_type_payment FROM loadable_payments
    UNION ALL SELECT 'fato_sales', price_total FROM loadable_sales
    UNION ALL
    SELECT
        table_name,
        any_value(try_cast(cell AS DECIMAL(20, 2)))
            FILTER (column_name IN ('price_total', 'value_type_payment'))
    FROM warehouse_cells ANTI JOIN oversized_cells USING (row_no)
    WHERE ends_with(table_name, '_null')
    GROUP BY table_name, row_no
)
SELECT
    built.table_name,
    row_count AS rows_built,
    row_count - count(loaded.table_name) AS rows_set_aside,
    count(loaded.table_name) AS rows_loaded,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount_loaded
FROM table_row_counts built
LEFT JOIN loaded ON loaded.table_name = built.table_name
WHERE NOT starts_with(built.table_name, 'shop_')
GROUP BY built.table_name, row_count
