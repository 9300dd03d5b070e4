-- uses: sales_star
WITH products AS (
    SELECT product_category_name, product_id, sum(itens_per_order)::BIGINT AS units,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue
    FROM (SELECT DISTINCT ON (order_id, product_id) * FROM sales_star)
    GROUP BY ALL
)
SELECT
    product_category_name,
    (row_number() OVER (category ORDER BY product_revenue DESC, product_id))::INTEGER
        AS revenue_rank,
    product_id,
    units,
    product_revenue,
    product_revenue::DOUBLE / nullif(sum(product_revenue) OVER category, 0)::DOUBLE AS revenue_share
FROM products
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY revenue_rank <= 10
