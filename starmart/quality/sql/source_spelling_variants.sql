WITH labels (table_name, column_name, variant) AS (
    SELECT 'shop_customers', 'customer_city', customer_city FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'customer_state', customer_state FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'order_status', order_status FROM shop_orders
    UNION ALL SELECT 'shop_payments', 'payment_type', payment_type FROM shop_payments
    UNION ALL
    SELECT 'shop_products', 'product_category_name', product_category_name FROM shop_products
)
SELECT
    table_name,
    column_name,
    variant,
    first_value(variant) OVER (
        PARTITION BY
            column_name, trim(regexp_replace(strip_accents(lower(variant)), '[\s\pZ]+', ' ', 'g'))
        ORDER BY count(*) DESC, length(variant), variant DESC
    ) AS usual_spelling,
    count(*) AS row_count
FROM labels
WHERE variant IS NOT NULL
GROUP BY table_name, column_name, variant
QUALIFY variant <> usual_spelling
