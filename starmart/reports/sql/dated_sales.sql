-- uses: sales_star
SELECT
    *,
    order_purchase_timestamp::DATE AS purchase_date,
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM sales_star
