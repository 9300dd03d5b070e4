WITH surplus AS (
    SELECT *, true AS is_unit FROM (
        SELECT * EXCLUDE (row_pos) FROM shop_order_items
        EXCEPT ALL
        SELECT DISTINCT * EXCLUDE (row_pos) FROM shop_order_items
    )
    UNION ALL BY NAME
    SELECT *, false AS is_unit FROM (
        SELECT * EXCLUDE (row_pos) FROM shop_payments
        EXCEPT ALL
        SELECT DISTINCT * EXCLUDE (row_pos) FROM shop_payments
    )
)
SELECT
    order_id,
    count(*) FILTER (is_unit) AS resent_units,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS excess_price,
    coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS excess_freight,
    count(*) FILTER (NOT is_unit) AS resent_payments,
    coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS excess_paid
FROM surplus
WHERE order_id IS NOT NULL
GROUP BY order_id
