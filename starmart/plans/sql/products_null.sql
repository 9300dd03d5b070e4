SELECT
    row_number() OVER (ORDER BY row_pos) AS products_null_id,
    product_id,
    coalesce(product_category_name, 'Desconhecido') AS product_category_name
FROM shop_products
WHERE row_pos NOT IN (SELECT row_pos FROM shop_products WHERE COLUMNS(*) IS NOT NULL)
