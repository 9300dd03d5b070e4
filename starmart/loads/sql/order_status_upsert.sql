-- uses: last_order_rows
WITH baseline AS (
    SELECT * EXCLUDE (row_pos) FROM shop_orders
    WHERE order_id IS NOT NULL
        AND 2 * row_pos::HUGEINT <= (SELECT min(row_pos)::HUGEINT + max(row_pos) FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_pos DESC) = 1
), differing AS (
    SELECT * EXCLUDE (row_pos) FROM last_order_rows EXCEPT SELECT * FROM baseline
)
SELECT
    order_id,
    * EXCLUDE (order_id),
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM baseline) THEN 'inserted'
        WHEN order_id IN (SELECT order_id FROM differing) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM last_order_rows
