-- uses: warehouse_bulk_load
SELECT
    run_no,
    table_name,
    run_no <> 2 OR sum(rows_loaded) OVER () = 0 AS accepted,
    if(run_no = 2, rows_loaded, 0) AS clashing_rows,
    rows_loaded AS rows_stored
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM warehouse_bulk_load)
