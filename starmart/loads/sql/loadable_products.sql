-- uses: dim_products
SELECT * FROM dim_products WHERE length(product_id) <= 33 AND length(product_category_name) <= 50
