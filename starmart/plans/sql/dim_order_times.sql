-- uses: first_order_rows
SELECT order_id, customer_id, order_purchase_timestamp
FROM first_order_rows
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
