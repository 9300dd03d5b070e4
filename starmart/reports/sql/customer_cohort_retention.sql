-- uses: dated_sales
WITH purchases AS (
    SELECT customer_unique_id, purchase_month,
        min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM dated_sales
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
