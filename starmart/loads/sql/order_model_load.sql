-- uses: dim_payments, dim_order_customers, dim_review, dim_products, dim_order_times
-- uses: dim_calendar_hour, fato_orders, fato_itens_orders
WITH built AS (
    SELECT 'dim_payments' AS table_name, *, value_type_payment AS amount FROM dim_payments
    UNION ALL BY NAME SELECT 'dim_order_customers' AS table_name, * FROM dim_order_customers
    UNION ALL BY NAME SELECT 'dim_review' AS table_name, * FROM dim_review
    UNION ALL BY NAME SELECT 'dim_products' AS table_name, * FROM dim_products
    UNION ALL BY NAME SELECT 'dim_order_times' AS table_name, * FROM dim_order_times
    UNION ALL BY NAME SELECT 'dim_calendar_hour' AS table_name, * FROM dim_calendar_hour
    UNION ALL BY NAME
    SELECT 'fato_orders' AS table_name, *, review_id AS id_review, price_total AS amount
    FROM fato_orders
    UNION ALL BY NAME
    SELECT 'fato_itens_orders' AS table_name, *, price AS amount FROM fato_itens_orders
), measured AS (
    SELECT *, coalesce(
        greatest(
            length(order_id), length(customer_id), length(customer_unique_id), length(product_id),
            length(id_review)
        ) > 33
        OR greatest(length(customer_city), length(product_category_name), length(payment_type)) > 50
        OR greatest(length(payment_installments::VARCHAR), length(review_score::VARCHAR)) > 10
        OR length(customer_state) > 5
        OR greatest(abs(amount), abs(freight_total), abs(paid_value)) >= 100000000,
        false
    ) AS over_limit
    FROM built
), remaining AS (
    SELECT * FROM measured WHERE NOT over_limit
), judged AS (
    SELECT table_name, amount, CASE
        WHEN over_limit THEN 'over limit'
        WHEN starts_with(table_name, 'dim_')
            OR order_id IN (SELECT order_id FROM remaining WHERE table_name = 'dim_payments')
            AND customer_id IN (
                SELECT customer_id FROM remaining WHERE table_name = 'dim_order_customers'
            )
            AND id_review IN (SELECT id_review FROM remaining WHERE table_name = 'dim_review')
            AND product_id IN (SELECT product_id FROM remaining WHERE table_name = 'dim_products')
            THEN 'loaded'
        ELSE 'orphaned'
    END AS outcome
    FROM measured
)
SELECT
    table_name,
    count(outcome) AS rows_built,
    count(*) FILTER (outcome = 'over limit') AS rows_over_limit,
    count(*) FILTER (outcome = 'orphaned') AS rows_orphaned,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    coalesce(sum(amount) FILTER (outcome = 'loaded'), 0)::DECIMAL(20, 2) AS amount_loaded
FROM unnest([
    'dim_payments', 'dim_order_customers', 'dim_review', 'dim_products', 'dim_order_times',
    'dim_calendar_hour', 'fato_orders', 'fato_itens_orders'
]) AS listed (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
