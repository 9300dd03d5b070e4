WITH keyed AS (
    SELECT 'shop_customers' AS table_name, [customer_id] AS parts, row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR AS version
    FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', [order_id], row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', [order_id, order_item_id::VARCHAR], row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_payments', [order_id, payment_sequential::VARCHAR], row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR
    FROM shop_payments
    UNION ALL
    SELECT 'shop_products', [product_id], row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR
    FROM shop_products
    UNION ALL
    SELECT 'shop_reviews', [review_id, order_id], row_pos,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (row_pos))))::VARCHAR
    FROM shop_reviews
)
SELECT
    table_name,
    array_to_string(parts, '|') AS key_value,
    min(row_pos) AS first_pos,
    count(*) AS row_count,
    count(DISTINCT version) AS versions
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, parts
HAVING count(*) > 1
