WITH orphans AS (
    SELECT 'shop_order_items' AS from_table, 'shop_orders' AS to_table, order_id AS key_value
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_payments', 'shop_orders', order_id
    FROM shop_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_reviews', 'shop_orders', order_id
    FROM shop_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_orders', 'shop_order_items', order_id
    FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
    UNION ALL
    SELECT 'shop_orders', 'shop_payments', order_id
    FROM shop_orders ANTI JOIN shop_payments USING (order_id)
    UNION ALL
    SELECT 'shop_orders', 'shop_reviews', order_id
    FROM shop_orders ANTI JOIN shop_reviews USING (order_id)
    UNION ALL
    SELECT 'shop_orders', 'shop_customers', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_order_items', 'shop_products', product_id
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
