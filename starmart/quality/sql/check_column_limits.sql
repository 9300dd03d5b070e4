-- uses: oversized_cells
SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count
FROM oversized_cells
GROUP BY ALL
