-- uses: first_order_rows
SELECT customer_id, order_purchase_timestamp
FROM first_order_rows
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
