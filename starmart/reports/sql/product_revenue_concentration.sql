-- uses: fato_sales
WITH products AS (
    SELECT product_id, sum(price_total)::DECIMAL(20, 2) AS product_revenue
    FROM (SELECT DISTINCT ON (order_id, product_id) * FROM fato_sales)
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER best_first AS revenue_rank,
    (sum(product_revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(product_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM products
WINDOW best_first AS (ORDER BY product_revenue DESC, product_id)
