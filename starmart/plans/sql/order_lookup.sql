SELECT * FROM shop_order_items
WHERE order_id = (
    SELECT order_id FROM shop_order_items
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    ORDER BY count(*) DESC, order_id
    LIMIT 1
)
