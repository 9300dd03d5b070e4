-- uses: oversized_cells, loadable_customers, loadable_orders, loadable_products
-- A row is counted under its first broken rule: limits in column order, then its keys.
WITH columns_in_order AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place, is_payment_fact
    FROM (VALUES
        (true, [
            'payments_id', 'order_id', 'customer_unique_id', 'customer_id', 'product_id',
            'payment_type', 'value_type_payment', 'payment_installments'
        ]),
        (false, [
            'order_id', 'review_id', 'customer_id', 'customer_unique_id', 'customer_city',
            'customer_state', 'product_id', 'price_total', 'freight_total', 'paid_value',
            'review_score', 'payment_installments', 'payment_type', 'value_type_payment',
            'product_category_name'
        ])
    ) layouts (is_payment_fact, names)
), broken AS (
    SELECT table_name, row_no, place, column_name || ' exceeds its limit' AS reason
    FROM oversized_cells
    JOIN columns_in_order USING (column_name)
    WHERE is_payment_fact = (table_name = 'fato_payments')
    UNION ALL
    SELECT table_name, row_no, 100, 'null or repeated primary key'
    FROM warehouse_cells
    WHERE table_name = 'dim_orders' AND column_name = 'customer_id'
    QUALIFY count(*) OVER (PARTITION BY cell) > 1
    UNION ALL
    SELECT table_name, row_no, place, column_name || ' is not in ' || dimension
    FROM warehouse_cells
    JOIN (VALUES
        ('customer_unique_id', 'dim_customers', 101),
        ('customer_id', 'dim_orders', 102),
        ('product_id', 'dim_products', 103)
    ) links (column_name, dimension, place) USING (column_name)
    ANTI JOIN (
        SELECT 'dim_customers' AS dimension, customer_unique_id AS cell FROM loadable_customers
        UNION ALL SELECT 'dim_orders', customer_id FROM loadable_orders
        UNION ALL SELECT 'dim_products', product_id FROM loadable_products
    ) USING (dimension, cell)
    WHERE starts_with(table_name, 'fato_')
)
SELECT table_name, reason, count(*) AS row_count
FROM (SELECT table_name, arg_min(reason, place) AS reason FROM broken GROUP BY table_name, row_no)
GROUP BY ALL
