SELECT * EXCLUDE (row_pos)
FROM shop_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, customer_unique_id ORDER BY row_pos) = 1
