SELECT * FROM shop_orders WHERE order_status IN ('canceled', 'shipped', 'unavailable', 'invoiced')
