-- uses: dated_sales
WITH monthly AS (
    SELECT product_category_name, purchase_month,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue
    FROM (SELECT DISTINCT ON (order_id, product_id) * FROM dated_sales)
    GROUP BY ALL
)
SELECT
    m.*,
    (sum(m.product_revenue) OVER (
        PARTITION BY m.product_category_name, year(m.purchase_month) ORDER BY m.purchase_month
    ))::DECIMAL(20, 2) AS year_to_date,
    m.product_revenue::DOUBLE / nullif(last_month.product_revenue, 0)::DOUBLE AS month_ratio,
    m.product_revenue::DOUBLE / nullif(last_year.product_revenue, 0)::DOUBLE AS year_ratio
FROM monthly m
LEFT JOIN monthly last_month
    ON last_month.product_category_name = m.product_category_name
    AND last_month.purchase_month = m.purchase_month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year
    ON last_year.product_category_name = m.product_category_name
    AND last_year.purchase_month = m.purchase_month - INTERVAL 12 MONTH
