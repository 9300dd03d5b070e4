-- uses: fato_sales, dim_customers, dim_products, purchase_times
SELECT
    f.*, customer_zip_code_prefix, customer_city, customer_state, product_category_name,
    order_purchase_timestamp
FROM fato_sales f
JOIN dim_customers USING (customer_unique_id)
JOIN dim_products USING (product_id)
JOIN purchase_times USING (customer_id)
