-- uses: split_orders_by_status
SELECT * EXCLUDE (order_status)
FROM shop_orders
WHERE row_pos NOT IN (SELECT row_pos FROM split_orders_by_status)
