-- uses: order_totals
WITH paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS amount
    FROM shop_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_id,
    coalesce(due.paid_value, 0)::DECIMAL(20, 2) AS amount_due,
    coalesce(paid.amount, 0)::DECIMAL(20, 2) AS amount_paid,
    (amount_paid - amount_due)::DECIMAL(20, 2) AS difference,
    CASE
        WHEN due.paid_value IS NULL THEN 'no_items'
        WHEN paid.amount IS NULL THEN 'unpaid'
        WHEN difference > 0 THEN 'overpaid'
        WHEN difference < 0 THEN 'underpaid'
    END AS finding
FROM order_totals due
FULL JOIN paid USING (order_id)
WHERE finding IS NOT NULL
