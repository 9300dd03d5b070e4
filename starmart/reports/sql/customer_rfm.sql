-- uses: dated_sales
WITH persons AS (
    SELECT
        customer_unique_id,
        ((SELECT max(purchase_date) FROM dated_sales) - max(purchase_date))::INTEGER
            AS recency_days,
        count(DISTINCT order_id) AS orders,
        sum(price_total)::DECIMAL(20, 2) AS product_revenue
    FROM (SELECT DISTINCT ON (customer_unique_id, order_id, product_id) * FROM dated_sales)
    GROUP BY customer_unique_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY product_revenue) - 1) // count(*) OVER ())::INTEGER
        AS monetary_score
FROM persons
