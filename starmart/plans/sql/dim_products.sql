SELECT product_id, product_category_name
FROM (
    SELECT * FROM shop_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
)
WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
