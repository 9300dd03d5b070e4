-- uses: warehouse_cells, oversized_cells, check_primary_keys, check_foreign_keys, table_row_counts
-- Only a dimension's key can repeat, and a dimension's key is its one column that ends in _id.
WITH violating AS (
    SELECT row_no FROM oversized_cells
    UNION
    SELECT row_no FROM warehouse_cells c
    JOIN check_primary_keys k ON k.table_name = c.table_name AND key_value = cell
    WHERE ends_with(column_name, '_id')
    UNION
    SELECT row_no FROM warehouse_cells JOIN check_foreign_keys USING (table_name, column_name)
    WHERE missing_value = cell
), figures AS (
    SELECT
        table_name,
        count(DISTINCT violating.row_no) AS violations,
        sum(try_cast(cell AS DECIMAL(20, 2)))
            FILTER (column_name IN ('price_total', 'value_type_payment')) AS amount
    FROM warehouse_cells c
    LEFT JOIN violating ON violating.row_no = c.row_no
    GROUP BY table_name
)
SELECT
    table_name,
    row_count AS rows_built,
    coalesce(violations, 0) AS rows_violating,
    if(EXISTS (FROM violating), 0, row_count) AS rows_loaded,
    if(EXISTS (FROM violating), 0, coalesce(amount, 0))::DECIMAL(20, 2) AS amount_loaded
FROM table_row_counts
LEFT JOIN figures USING (table_name)
WHERE NOT starts_with(table_name, 'shop_')
