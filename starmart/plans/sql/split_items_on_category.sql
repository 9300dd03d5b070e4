-- uses: dim_products
SELECT
    row_pos, order_id, i.product_id, price, product_category_name,
    if(product_category_name IS NULL, 'rejected', 'clean') AS side
FROM shop_order_items i
LEFT JOIN dim_products p ON p.product_id = i.product_id
