-- uses: dim_orders
SELECT * FROM dim_orders
WHERE length(customer_id) <= 33
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
