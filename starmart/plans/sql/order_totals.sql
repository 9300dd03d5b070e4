SELECT
    order_id,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS price_total,
    coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight_total,
    (price_total + freight_total)::DECIMAL(20, 2) AS paid_value
FROM shop_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
