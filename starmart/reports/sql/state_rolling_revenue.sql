-- uses: dated_sales
WITH daily AS (
    SELECT customer_state, purchase_date, sum(price_total) AS revenue
    FROM (SELECT DISTINCT ON (customer_state, order_id, product_id) * FROM dated_sales)
    GROUP BY ALL
), calendar AS (
    SELECT
        customer_state,
        unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
            AS purchase_date
    FROM daily
    GROUP BY customer_state
)
SELECT
    customer_state,
    purchase_date,
    coalesce(revenue, 0)::DECIMAL(20, 2) AS product_revenue,
    coalesce(sum(revenue) OVER (by_day ROWS 6 PRECEDING), 0)::DECIMAL(20, 2) AS revenue_7d,
    coalesce(sum(revenue) OVER (by_day ROWS 29 PRECEDING), 0)::DECIMAL(20, 2) AS revenue_30d
FROM calendar
LEFT JOIN daily USING (customer_state, purchase_date)
WINDOW by_day AS (PARTITION BY customer_state ORDER BY purchase_date)
