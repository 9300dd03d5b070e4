-- uses: order_products, dim_products
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM order_products
    JOIN dim_products USING (product_id)
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM held
), contained (order_id, categories) AS (
    SELECT order_id, [category] FROM held
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM contained
    JOIN held USING (order_id)
    WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category)
        >= (SELECT greatest(5, n / 2000) FROM baskets)
)
SELECT
    categories,
    len(categories)::INTEGER AS set_size,
    count(*) AS orders,
    count(*) / (SELECT n FROM baskets) AS support
FROM contained
WHERE len(categories) > 1
GROUP BY categories
