-- uses: complete_customer_rows
SELECT
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    if(
        2 * row_pos::HUGEINT <= (SELECT min(row_pos)::HUGEINT + max(row_pos) FROM shop_customers),
        1, 2
    ) AS delivery
FROM complete_customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY row_pos) = 1
