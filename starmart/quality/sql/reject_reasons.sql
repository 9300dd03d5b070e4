-- uses: sales_null, payments_null
WITH cells AS (
    SELECT 'sales_null' AS table_name, * FROM (
        UNPIVOT (
            SELECT sales_null_id AS id, order_id AS of_order, COLUMNS(*) IS NULL FROM sales_null
        )
        ON COLUMNS(* EXCLUDE (id, of_order)) INTO NAME column_name VALUE is_null
    )
    UNION ALL
    SELECT 'payments_null', * FROM (
        UNPIVOT (
            SELECT payments_null_id AS id, order_id AS of_order, COLUMNS(*) IS NULL
            FROM payments_null
        )
        ON COLUMNS(* EXCLUDE (id, of_order)) INTO NAME column_name VALUE is_null
    )
), reasons AS (
    SELECT table_name, of_order, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM cells
    WHERE is_null
    GROUP BY table_name, id, of_order
)
SELECT
    table_name, names AS missing_columns, count(*) AS row_count, count(DISTINCT of_order) AS orders
FROM reasons
GROUP BY table_name, names
