-- uses: complete_customer_rows
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM complete_customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY row_pos) = 1
