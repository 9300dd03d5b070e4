-- uses: payments_by_type
WITH records AS (
    SELECT order_id, customer_id, min(row_pos) AS pos FROM shop_orders GROUP BY ALL
), persons AS (
    SELECT customer_id, customer_unique_id, min(row_pos) AS pos FROM shop_customers GROUP BY ALL
), baskets AS (
    SELECT order_id, product_id, min(row_pos) AS pos FROM shop_order_items GROUP BY ALL
)
SELECT
    g.order_id, o.customer_id, c.customer_unique_id, i.product_id, g.payment_installments,
    g.payment_type, g.value_type_payment, p.product_category_name, g.payment_sequential_per_type,
    g.row_pos AS payment_pos, o.pos AS order_pos, c.pos AS customer_pos,
    i.pos AS item_pos, p.row_pos AS product_pos,
    g.order_id IS NOT NULL AND g.payment_type IS NOT NULL AND g.payment_installments IS NOT NULL
        AND o.customer_id IS NOT NULL AND c.customer_unique_id IS NOT NULL
        AND i.product_id IS NOT NULL AND p.product_category_name IS NOT NULL AS complete
FROM payments_by_type g
LEFT JOIN records o ON o.order_id IS NOT DISTINCT FROM g.order_id
LEFT JOIN persons c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
LEFT JOIN baskets i ON i.order_id IS NOT DISTINCT FROM g.order_id
LEFT JOIN shop_products p ON p.product_id IS NOT DISTINCT FROM i.product_id
