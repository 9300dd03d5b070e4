-- uses: dim_orders
SELECT customer_id, min(order_purchase_timestamp) AS order_purchase_timestamp
FROM dim_orders
GROUP BY customer_id
