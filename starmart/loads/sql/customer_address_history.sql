-- uses: complete_customer_rows, purchase_times
WITH moves AS (
    SELECT *, order_purchase_timestamp AS valid_from
    FROM complete_customer_rows
    JOIN purchase_times USING (customer_id)
    QUALIFY [customer_zip_code_prefix::VARCHAR, customer_city, customer_state] IS DISTINCT FROM
        lag([customer_zip_code_prefix::VARCHAR, customer_city, customer_state])
        OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, row_pos)
)
SELECT
    customer_unique_id,
    (row_number() OVER by_time)::INTEGER AS version_no,
    customer_zip_code_prefix, customer_city, customer_state, valid_from,
    lead(valid_from) OVER by_time AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW by_time AS (PARTITION BY customer_unique_id ORDER BY valid_from, row_pos)
