-- uses: dim_customers
SELECT * FROM dim_customers
WHERE length(customer_unique_id) <= 33
    AND length(customer_city) <= 50
    AND length(customer_state) <= 5
