-- uses: first_order_rows, item_rows_with_totals
WITH lines AS (
    SELECT * FROM item_rows_with_totals
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_pos) = 1
), paid AS (
    SELECT order_id, sum(payment_value) AS amount FROM shop_payments GROUP BY order_id
)
SELECT
    o.order_id, o.customer_id, c.customer_unique_id, l.product_id, l.price, l.freight_value,
    l.price_total, l.freight_total, l.itens_per_order, p.product_category_name,
    if(o.order_id IS NULL, NULL, coalesce(paid.amount, 0))::DECIMAL(20, 2) AS paid_value,
    o.row_pos AS order_pos, l.row_pos AS item_pos,
    p.row_pos AS product_pos, c.row_pos AS customer_pos,
    o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND c.customer_unique_id IS NOT NULL
        AND l.product_id IS NOT NULL AND l.price IS NOT NULL AND l.freight_value IS NOT NULL
        AND p.product_category_name IS NOT NULL AS sound
FROM first_order_rows o
LEFT JOIN paid ON paid.order_id = o.order_id
LEFT JOIN lines l ON l.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN shop_products p ON p.product_id IS NOT DISTINCT FROM l.product_id
LEFT JOIN shop_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
