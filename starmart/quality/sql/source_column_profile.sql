-- The outer joins give an empty table one row, without a row_pos, that names its columns.
WITH cells AS (
    SELECT 'shop_customers' AS table_name, * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_customers t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
    UNION ALL
    SELECT 'shop_orders', * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_orders t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
    UNION ALL
    SELECT 'shop_order_items', * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_order_items t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
    UNION ALL
    SELECT 'shop_payments', * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_payments t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
    UNION ALL
    SELECT 'shop_products', * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_products t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
    UNION ALL
    SELECT 'shop_reviews', * FROM (
        SELECT row_pos AS pos, {'text': COLUMNS(t.*)::VARCHAR, 'kind': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN shop_reviews t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (pos, row_pos))))
)
SELECT
    table_name,
    column_name,
    count(pos) AS row_count,
    count(pos) - count(cell.text) AS null_count,
    count(DISTINCT cell.text) AS distinct_count,
    max(if(cell.kind = 'VARCHAR', length(cell.text), NULL))::INTEGER AS max_length
FROM cells
GROUP BY table_name, column_name
