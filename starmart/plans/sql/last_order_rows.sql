SELECT * FROM shop_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_pos DESC) = 1
